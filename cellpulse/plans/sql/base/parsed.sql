-- Cycler export rows with their parsed time and numeric text fields.
SELECT *,
       CASE WHEN regexp_full_match(trim(ts_text), '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') THEN try_strptime(trim(ts_text), '%d-%m-%Y %H:%M:%S') END AS ts_parsed,
       CASE WHEN regexp_full_match(trim(voltage_mv), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(voltage_mv) AS DOUBLE)) THEN TRY_CAST(trim(voltage_mv) AS DOUBLE) END AS v_parsed,
       CASE WHEN regexp_full_match(trim(current_ma), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(current_ma) AS DOUBLE)) THEN TRY_CAST(trim(current_ma) AS DOUBLE) END AS i_parsed,
       CASE WHEN regexp_full_match(trim(power_w), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(power_w) AS DOUBLE)) THEN TRY_CAST(trim(power_w) AS DOUBLE) END AS p_parsed
FROM cycler_samples
