SELECT oem, cell_id, record_id, source_file, line_no, n_on_line, n_copies
FROM (SELECT *, sum(n_on_line) OVER (PARTITION BY oem, dataset_id, cell_id, cycle_id, step_id, record_id, ts_text,
                                     test_time_min, voltage_mv, current_ma, capacity_mah, energy_mwh, power_w) AS n_copies
      FROM (SELECT *, count(*) AS n_on_line FROM cycler_samples
            WHERE cell_id IS NOT NULL AND record_id IS NOT NULL GROUP BY ALL))
WHERE n_copies > 1
