WITH b AS (
  SELECT oem, cell_id, source_file, line_no, ts, cycle_id, record_id, current_ma, voltage_mv,
         CASE WHEN current_ma > 50 THEN 'Charge' WHEN current_ma < -50 THEN 'Discharge' ELSE 'Rest' END AS state,
         (voltage_mv / 1000.0) * abs(current_ma / 1000.0) AS p
  FROM tel WHERE cell_id IS NOT NULL
), l AS (
  SELECT *, row_number() OVER w AS rn, lag(ts) OVER w AS pts,
         lag(cycle_id) OVER w AS pcyc, lag(state) OVER w AS pstate
  FROM b WINDOW w AS (PARTITION BY oem, cell_id ORDER BY ts ASC NULLS LAST, source_file, line_no,
                      record_id ASC NULLS FIRST, cycle_id ASC NULLS FIRST,
                      current_ma ASC NULLS FIRST, voltage_mv ASC NULLS FIRST)
), s AS (
  SELECT *,
         CASE WHEN rn = 1 OR cycle_id IS DISTINCT FROM pcyc OR state IS DISTINCT FROM pstate THEN 1 ELSE 0 END AS st,
         coalesce(1000.0 * p * (date_diff('second', pts, ts) / 3600.0), 0.0) AS inc
  FROM l
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY oem, cell_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_no FROM s
)
SELECT oem, cell_id, source_file, line_no, CAST(run_no AS BIGINT) AS run_no,
       sum(inc) OVER (PARTITION BY oem, cell_id, run_no ORDER BY rn ROWS UNBOUNDED PRECEDING) AS calc_energy_mwh
FROM r
