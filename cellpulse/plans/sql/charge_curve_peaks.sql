WITH steady AS (
  SELECT oem, cell_id, cycle_id, voltage_mv AS v, capacity_mah AS q,
         row_number() OVER (PARTITION BY oem, cell_id, cycle_id ORDER BY capacity_mah, voltage_mv) AS n
  FROM (SELECT *, max(current_ma) OVER (PARTITION BY oem, cell_id, cycle_id) AS top
        FROM tel WHERE cell_id IS NOT NULL AND cycle_id IS NOT NULL AND current_ma > 50)
  WHERE current_ma >= 0.95 * top AND voltage_mv IS NOT NULL AND capacity_mah IS NOT NULL),
grid AS (
  SELECT oem, cell_id, cycle_id, unnest(range(CAST(floor(arg_min(v, n) / 20) AS BIGINT) * 20 + 20,
                                              CAST(floor(max(v)) AS BIGINT) + 1, 20)) AS edge_mv
  FROM steady GROUP BY oem, cell_id, cycle_id),
firsts AS (
  SELECT oem, cell_id, cycle_id, edge_mv, min(n) AS n
  FROM grid JOIN steady USING (oem, cell_id, cycle_id) WHERE v >= edge_mv GROUP BY oem, cell_id, cycle_id, edge_mv),
reached AS (
  SELECT oem, cell_id, cycle_id, edge_mv, b.q + (edge_mv - b.v) / (a.v - b.v) * (a.q - b.q) AS q
  FROM firsts JOIN steady a USING (oem, cell_id, cycle_id, n)
  JOIN (SELECT oem, cell_id, cycle_id, n + 1 AS n, v, q FROM steady) b USING (oem, cell_id, cycle_id, n)),
steps AS (
  SELECT a.oem, a.cell_id, a.cycle_id, a.edge_mv, b.q - a.q AS added,
         max(b.q - a.q) OVER (PARTITION BY a.oem, a.cell_id, a.cycle_id) AS most
  FROM reached a JOIN reached b
    ON a.oem = b.oem AND a.cell_id = b.cell_id AND a.cycle_id = b.cycle_id AND b.edge_mv = a.edge_mv + 20)
SELECT oem, cell_id, cycle_id, CAST(min(edge_mv) FILTER (added >= most - 0.001) AS DOUBLE) AS peak_mv, max(most) AS peak_mah
FROM steps GROUP BY oem, cell_id, cycle_id
