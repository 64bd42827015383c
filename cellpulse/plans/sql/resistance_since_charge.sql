SELECT oem, cell_id, cycle_id, source_file, line_no, ts, dcir_ohm, c.ts AS charge_ts,
       (epoch(ts) - epoch(c.ts)) / 3600.0 AS hours_since_charge, c.mah AS charge_mah, c.mv AS charge_mv
FROM (SELECT *, (SELECT max({'ts': t.ts, 'mah': t.capacity_mah, 'mv_known': t.voltage_mv IS NOT NULL, 'mv': t.voltage_mv})
                 FROM tel t
                 WHERE t.oem = e.oem AND t.cell_id = e.cell_id AND t.ts <= e.ts
                   AND t.current_ma > 50 AND t.capacity_mah > 0) AS c
      FROM valid_edges e WHERE ts IS NOT NULL)
