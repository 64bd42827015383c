SELECT oem, source_file, line_no, ts_text, ts_parsed AS ts FROM parsed
