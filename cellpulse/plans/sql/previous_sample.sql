SELECT oem, cell_id, source_file, line_no, prev_current_ma, prev_voltage_mv FROM seq
