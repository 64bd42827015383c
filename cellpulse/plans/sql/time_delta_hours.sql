SELECT oem, cell_id, source_file, line_no, coalesce(date_diff('second', prev_ts, ts) / 3600.0, 0.0) AS dt_h FROM seq
