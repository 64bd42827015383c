WITH s AS (SELECT oem, count(*) AS n_cells,
       avg(capacity_mah) AS capacity_mean, stddev_samp(capacity_mah) AS capacity_std,
       avg(dcir_ohm) AS dcir_mean, stddev_samp(dcir_ohm) AS dcir_std
FROM cells GROUP BY oem)
SELECT oem,
       CAST(rank() OVER (ORDER BY capacity_mean DESC NULLS LAST) AS INTEGER) AS capacity_rank,
       CAST(rank() OVER (ORDER BY dcir_mean ASC NULLS LAST) AS INTEGER) AS dcir_rank,
       CAST(rank() OVER (ORDER BY capacity_std ASC NULLS LAST) AS INTEGER) AS consistency_rank
FROM s
