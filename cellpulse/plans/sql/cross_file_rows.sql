SELECT s.oem, s.cell_id, s.record_id, s.source_file, s.line_no, h.home_file
FROM cycler_samples s
JOIN (SELECT *, first_value(source_file) OVER w AS home_file, first_value(n) OVER w AS home_n
      FROM (SELECT oem, cell_id, source_file, count(*) AS n FROM cycler_samples
            WHERE cell_id IS NOT NULL GROUP BY oem, cell_id, source_file)
      WINDOW w AS (PARTITION BY oem, cell_id ORDER BY n DESC, source_file)) h
  ON s.oem = h.oem AND s.cell_id = h.cell_id AND s.source_file = h.source_file
WHERE 10 * h.n < h.home_n
