SELECT oem, CAST(regr_count(energy_mwh, proxy) AS BIGINT) AS n,
       regr_sxy(energy_mwh, proxy) / NULLIF(sqrt(regr_sxx(energy_mwh, proxy) * regr_syy(energy_mwh, proxy)), 0) AS r
FROM (SELECT oem, energy_mwh, capacity_mah * (voltage_mv / 1000.0) AS proxy FROM tel WHERE oem = 'OEM1')
GROUP BY oem
