-- Aligned raw fields, as text.
SELECT oem, archive, member, line_no,
       g[1] AS dataset_id,
       g[2] AS cell_id,
       g[3] AS cycle_id,
       g[4] AS step_id,
       g[5] AS record_id,
       g[6] AS ts_text,
       g[7] AS test_time_min,
       g[8] AS voltage_mv,
       g[9] AS current_ma,
       g[10] AS capacity_mah,
       g[11] AS energy_mwh,
       g[12] AS power_w
FROM raw_kept
