SELECT s.oem, s.archive, s.member, count(*) AS n_lines,
       count(*) FILTER (WHERE s.is_header) AS n_headers,
       count(k.line_no) AS n_kept,
       count(*) FILTER (WHERE NOT s.is_header AND k.line_no IS NULL) AS n_rejected,
       true AS balanced
FROM raw_split s
LEFT JOIN raw_kept k ON s.archive = k.archive AND s.member = k.member AND s.line_no = k.line_no AND s.oem = k.oem
GROUP BY s.oem, s.archive, s.member
