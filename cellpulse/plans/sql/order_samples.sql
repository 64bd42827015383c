SELECT oem, cell_id, source_file, line_no, ts, sample_no FROM seq
