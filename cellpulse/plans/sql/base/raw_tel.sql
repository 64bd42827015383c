-- Typed telemetry from aligned raw fields.
SELECT oem, archive, member, line_no,
       CASE WHEN regexp_full_match(trim(dataset_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(dataset_id) AS BIGINT) END AS dataset_id, CASE WHEN regexp_full_match(trim(cell_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(cell_id) AS BIGINT) END AS cell_id,
       CASE WHEN regexp_full_match(trim(cycle_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(cycle_id) AS BIGINT) END AS cycle_id, CASE WHEN regexp_full_match(trim(step_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(step_id) AS BIGINT) END AS step_id,
       CASE WHEN regexp_full_match(trim(record_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(record_id) AS BIGINT) END AS record_id, CASE WHEN regexp_full_match(trim(ts_text), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') THEN try_strptime(trim(ts_text), '%d-%m-%Y %H:%M:%S') END AS ts,
       CASE WHEN regexp_full_match(trim(test_time_min), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(test_time_min) AS DOUBLE)) THEN TRY_CAST(trim(test_time_min) AS DOUBLE) END AS test_time_min, CASE WHEN regexp_full_match(trim(voltage_mv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(voltage_mv) AS DOUBLE)) THEN TRY_CAST(trim(voltage_mv) AS DOUBLE) END AS voltage_mv,
       CASE WHEN regexp_full_match(trim(current_ma), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(current_ma) AS DOUBLE)) THEN TRY_CAST(trim(current_ma) AS DOUBLE) END AS current_ma, CASE WHEN regexp_full_match(trim(capacity_mah), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(capacity_mah) AS DOUBLE)) THEN TRY_CAST(trim(capacity_mah) AS DOUBLE) END AS capacity_mah,
       CASE WHEN regexp_full_match(trim(energy_mwh), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(energy_mwh) AS DOUBLE)) THEN TRY_CAST(trim(energy_mwh) AS DOUBLE) END AS energy_mwh, CASE WHEN regexp_full_match(trim(power_w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(power_w) AS DOUBLE)) THEN TRY_CAST(trim(power_w) AS DOUBLE) END AS power_w
FROM raw_fields
