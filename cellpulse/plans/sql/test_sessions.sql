SELECT oem, cell_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_rows
FROM (SELECT *, count(*) FILTER (new) OVER (PARTITION BY oem, cell_id ORDER BY ts) AS session_no
      FROM (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY oem, cell_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS new
            FROM tel WHERE cell_id IS NOT NULL AND ts IS NOT NULL))
GROUP BY oem, cell_id, session_no
