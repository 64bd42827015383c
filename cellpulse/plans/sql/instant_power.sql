SELECT oem, source_file, line_no, (voltage_mv / 1000.0) * abs(current_ma / 1000.0) AS calc_power_w FROM tel
