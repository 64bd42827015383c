SELECT oem, count(*) AS n_cells,
       avg(capacity_mah) AS capacity_mean, stddev_samp(capacity_mah) AS capacity_std,
       avg(dcir_ohm) AS dcir_mean, stddev_samp(dcir_ohm) AS dcir_std
FROM cells GROUP BY oem
