WITH rt AS (
  SELECT oem, member AS source_file, line_no, cell_id, cycle_id, record_id, ts, voltage_mv, current_ma, capacity_mah
  FROM raw_tel WHERE cell_id IS NOT NULL
), rs AS (
  SELECT *, lag(current_ma) OVER w AS prev_i, lag(voltage_mv) OVER w AS prev_v
  FROM rt WINDOW w AS (PARTITION BY oem, cell_id ORDER BY ts ASC NULLS LAST, source_file, line_no,
                      record_id ASC NULLS FIRST, cycle_id ASC NULLS FIRST,
                      current_ma ASC NULLS FIRST, voltage_mv ASC NULLS FIRST)
), re AS (
  SELECT oem, cell_id, (abs(prev_v - voltage_mv) / 1000.0) / NULLIF(abs(prev_i - current_ma) / 1000.0, 0) AS r
  FROM rs WHERE current_ma < -50 AND abs(prev_i) < 20
)
SELECT c.oem, c.cell_id, c.capacity_mah, d.dcir_ohm
FROM (SELECT oem, cell_id, max(capacity_mah) AS capacity_mah FROM rt WHERE current_ma < -50 GROUP BY oem, cell_id) c
JOIN (SELECT oem, cell_id, median(r) AS dcir_ohm FROM re WHERE r > 0 AND r < 1.5 GROUP BY oem, cell_id) d
  ON c.oem = d.oem AND c.cell_id = d.cell_id
