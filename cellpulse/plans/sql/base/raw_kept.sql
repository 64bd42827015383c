-- Lines whose fields can be aligned to the twelve cycler positions.
SELECT oem, archive, member, line_no,
       CASE WHEN len(f) = 12 THEN list_transform(f, lambda x: NULLIF(x, ''))
            ELSE list_filter(f, lambda x: x <> '') END AS g
FROM raw_split
WHERE NOT is_header
  AND (len(f) = 12 OR (len(f) > 12 AND len(list_filter(f, lambda x: x <> '')) = 12))
