SELECT oem, cell_id, cycle_id, source_file, line_no, ts,
       prev_current_ma, prev_voltage_mv, current_ma, voltage_mv
FROM edges
