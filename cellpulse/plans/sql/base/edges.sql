-- Rest-to-discharge edges with their Ohm's-law resistance.
SELECT oem, cell_id, cycle_id, source_file, line_no, ts,
       prev_current_ma, prev_voltage_mv, current_ma, voltage_mv,
       abs(prev_voltage_mv - voltage_mv) / 1000.0 AS dv_v,
       abs(prev_current_ma - current_ma) / 1000.0 AS di_a,
       (abs(prev_voltage_mv - voltage_mv) / 1000.0)
         / NULLIF(abs(prev_current_ma - current_ma) / 1000.0, 0) AS dcir_ohm
FROM seq
WHERE current_ma < -50 AND abs(prev_current_ma) < 20
