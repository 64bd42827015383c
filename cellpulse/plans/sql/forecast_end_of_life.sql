SELECT oem, cell_id, last_cycle, n_cycles, soh_slope,
       CASE WHEN soh_slope < -1e-9 THEN (0.8 - soh_start) / soh_slope END AS eol_cycle
FROM (SELECT oem, cell_id, last_cycle, count(y) AS n_cycles,
             CASE WHEN count(y) > 1 THEN regr_slope(y, cycle_id) END AS soh_slope,
             regr_intercept(y, cycle_id) AS soh_start
      FROM (SELECT *, CASE WHEN cycle_id < last_cycle THEN discharge_capacity / 4800.0 END AS y
            FROM (SELECT *, max(cycle_id) OVER (PARTITION BY oem, cell_id) AS last_cycle FROM targets))
      GROUP BY oem, cell_id, last_cycle)
