SELECT oem, source_file, line_no, v_parsed AS voltage_mv, i_parsed AS current_ma, p_parsed AS power_w FROM parsed
