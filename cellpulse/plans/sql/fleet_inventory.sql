SELECT oem, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
       count(DISTINCT CASE WHEN cell_id IS NOT NULL AND cycle_id IS NOT NULL
                           THEN CAST(cell_id AS VARCHAR) || ':' || CAST(cycle_id AS VARCHAR) END) AS n_cycles,
       count(DISTINCT source_file) AS n_files, min(ts) AS first_ts, max(ts) AS last_ts
FROM tel GROUP BY oem
