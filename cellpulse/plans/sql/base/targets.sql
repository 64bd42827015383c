-- Per-cycle discharge capacity and peak power.
SELECT oem, cell_id, cycle_id, max(capacity_mah) AS discharge_capacity, max(power_w) AS peak_power
FROM tel
WHERE cell_id IS NOT NULL AND cycle_id IS NOT NULL AND current_ma < -50
GROUP BY oem, cell_id, cycle_id
