WITH health AS (
  SELECT oem, cell_id, cycle_id, discharge_capacity / 4800.0 AS soh,
         max(cycle_id) OVER (PARTITION BY oem, cell_id) AS last_cycle
  FROM targets),
used AS (SELECT * FROM health WHERE cycle_id < last_cycle AND soh IS NOT NULL),
splits AS (
  SELECT k.oem, k.cell_id, k.cycle_id AS knee_cycle,
         regr_slope(u.soh, u.cycle_id) FILTER (u.cycle_id <= k.cycle_id) AS slope_before,
         regr_slope(u.soh, u.cycle_id) FILTER (u.cycle_id > k.cycle_id) AS slope_after,
         regr_syy(u.soh, u.cycle_id) FILTER (u.cycle_id <= k.cycle_id)
           * (1 - regr_r2(u.soh, u.cycle_id) FILTER (u.cycle_id <= k.cycle_id))
         + regr_syy(u.soh, u.cycle_id) FILTER (u.cycle_id > k.cycle_id)
           * (1 - regr_r2(u.soh, u.cycle_id) FILTER (u.cycle_id > k.cycle_id)) AS error
  FROM used k JOIN used u USING (oem, cell_id)
  GROUP BY k.oem, k.cell_id, k.cycle_id
  HAVING count(*) FILTER (u.cycle_id <= k.cycle_id) >= 3 AND count(*) FILTER (u.cycle_id > k.cycle_id) >= 3),
best AS (
  SELECT oem, cell_id, min({'knee_cycle': knee_cycle, 'before': slope_before, 'after': slope_after}) AS k
  FROM (SELECT *, min(error) OVER (PARTITION BY oem, cell_id) AS least FROM splits)
  WHERE error <= least + 1e-9 GROUP BY oem, cell_id)
SELECT c.oem, c.cell_id, k.knee_cycle, k.before AS slope_before, k.after AS slope_after
FROM (SELECT DISTINCT oem, cell_id FROM health) c
LEFT JOIN (SELECT * FROM best WHERE k.after < k.before - 1e-9) b USING (oem, cell_id)
