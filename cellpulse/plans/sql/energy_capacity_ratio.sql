SELECT oem, count(*) AS n, quantile_cont(r, 0.25) AS q1,
       quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q3
FROM (SELECT oem, energy_mwh / capacity_mah AS r FROM tel
      WHERE energy_mwh IS NOT NULL AND capacity_mah IS NOT NULL AND capacity_mah <> 0)
GROUP BY oem
