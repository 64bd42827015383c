-- Each cell's samples in order, with the preceding sample's values.
SELECT *,
       lag(current_ma) OVER w AS prev_current_ma,
       lag(voltage_mv) OVER w AS prev_voltage_mv,
       lag(ts) OVER w AS prev_ts,
       row_number() OVER w AS sample_no
FROM tel
WHERE cell_id IS NOT NULL
WINDOW w AS (PARTITION BY oem, cell_id ORDER BY ts ASC NULLS LAST, source_file, line_no,
                      record_id ASC NULLS FIRST, cycle_id ASC NULLS FIRST,
                      current_ma ASC NULLS FIRST, voltage_mv ASC NULLS FIRST)
