SELECT oem, 'ts_text' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE ts_text IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE ts_text IS NOT NULL AND ts_parsed IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'voltage_mv' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE voltage_mv IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE voltage_mv IS NOT NULL AND v_parsed IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'current_ma' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE current_ma IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE current_ma IS NOT NULL AND i_parsed IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'power_w' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE power_w IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE power_w IS NOT NULL AND p_parsed IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'dataset_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE dataset_id IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE dataset_id IS NOT NULL AND dataset_id IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'cell_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE cell_id IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE cell_id IS NOT NULL AND cell_id IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'cycle_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE cycle_id IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE cycle_id IS NOT NULL AND cycle_id IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'step_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE step_id IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE step_id IS NOT NULL AND step_id IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'record_id' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE record_id IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE record_id IS NOT NULL AND record_id IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'test_time_min' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE test_time_min IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE test_time_min IS NOT NULL AND test_time_min IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'capacity_mah' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE capacity_mah IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE capacity_mah IS NOT NULL AND capacity_mah IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
UNION ALL
SELECT oem, 'energy_mwh' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE energy_mwh IS NULL) AS n_null_raw,
       count(*) FILTER (WHERE energy_mwh IS NOT NULL AND energy_mwh IS NULL) AS n_unparsed
FROM parsed GROUP BY oem
