SELECT oem, cell_id, cycle_id,
       max(test_time_min) FILTER (steady) AS cc_time_min,
       max(test_time_min) - max(test_time_min) FILTER (steady) AS cv_time_min,
       max(capacity_mah) FILTER (steady) AS cc_capacity_mah,
       max(capacity_mah) - max(capacity_mah) FILTER (steady) AS cv_capacity_mah
FROM (SELECT *, current_ma >= 0.95 * max(current_ma) OVER (PARTITION BY oem, cell_id, cycle_id) AS steady
      FROM tel WHERE cell_id IS NOT NULL AND cycle_id IS NOT NULL AND current_ma > 50)
GROUP BY oem, cell_id, cycle_id
