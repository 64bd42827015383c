SELECT oem, source_file, count(*) AS n_lines, count(*) FILTER (ts < latest) AS n_late,
       coalesce(max(date_diff('second', ts, latest)) FILTER (ts < latest), 0) AS max_late_s
FROM (SELECT *, max(ts) OVER (PARTITION BY oem, source_file ORDER BY line_no
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM tel)
GROUP BY oem, source_file
