WITH t AS (
  SELECT oem, energy_mwh, capacity_mah, power_w,
         capacity_mah * (voltage_mv / 1000.0) AS proxy,
         (voltage_mv / 1000.0) * abs(current_ma / 1000.0) AS calc_power
  FROM tel
)
SELECT oem, 'energy_mwh' AS signal, 'energy_proxy_mwh' AS candidate, CAST(regr_count(energy_mwh, proxy) AS BIGINT) AS n,
       regr_sxy(energy_mwh, proxy) / NULLIF(sqrt(regr_sxx(energy_mwh, proxy) * regr_syy(energy_mwh, proxy)), 0) AS r
FROM t GROUP BY oem
UNION ALL
SELECT oem, 'energy_mwh' AS signal, 'capacity_mah' AS candidate, CAST(regr_count(energy_mwh, capacity_mah) AS BIGINT) AS n,
       regr_sxy(energy_mwh, capacity_mah) / NULLIF(sqrt(regr_sxx(energy_mwh, capacity_mah) * regr_syy(energy_mwh, capacity_mah)), 0) AS r
FROM t GROUP BY oem
UNION ALL
SELECT oem, 'power_w' AS signal, 'calc_power_w' AS candidate, CAST(regr_count(power_w, calc_power) AS BIGINT) AS n,
       regr_sxy(power_w, calc_power) / NULLIF(sqrt(regr_sxx(power_w, calc_power) * regr_syy(power_w, calc_power)), 0) AS r
FROM t GROUP BY oem
