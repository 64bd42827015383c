-- Typed telemetry.
SELECT oem, source_file, line_no, dataset_id, cell_id, cycle_id, step_id, record_id,
       ts_parsed AS ts, CAST(test_time_min AS DOUBLE) AS test_time_min,
       v_parsed AS voltage_mv, i_parsed AS current_ma,
       CAST(capacity_mah AS DOUBLE) AS capacity_mah, CAST(energy_mwh AS DOUBLE) AS energy_mwh,
       p_parsed AS power_w
FROM parsed
