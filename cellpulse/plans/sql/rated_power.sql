WITH p AS (SELECT oem, max(power_w) AS peak_power_w FROM tel WHERE current_ma < -50 GROUP BY oem)
SELECT oem, peak_power_w, max(peak_power_w) OVER () AS fleet_peak_power_w FROM p
