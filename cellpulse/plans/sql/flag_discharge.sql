SELECT oem, source_file, line_no, current_ma, coalesce(current_ma < -50, false) AS is_discharge FROM tel
