WITH l AS (
  SELECT oem, cell_id, 'capacity_mah' AS metric, capacity_mah AS value FROM cells WHERE capacity_mah IS NOT NULL
  UNION ALL
  SELECT oem, cell_id, 'dcir_ohm', dcir_ohm FROM cells WHERE dcir_ohm IS NOT NULL
), q AS (
  SELECT oem, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM l GROUP BY oem, metric
), b AS (
  SELECT q.oem, q.metric, q.n, q.q1, q.median, q.q3,
         least(min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_lo,
         greatest(max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_hi
  FROM q JOIN l ON q.oem = l.oem AND q.metric = l.metric
  GROUP BY q.oem, q.metric, q.n, q.q1, q.median, q.q3
)
SELECT l.oem, l.cell_id, l.metric, l.value
FROM l JOIN b ON l.oem = b.oem AND l.metric = b.metric
WHERE l.value < b.whisker_lo OR l.value > b.whisker_hi
