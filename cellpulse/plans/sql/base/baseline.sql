-- Each row predicted by the mean label of the other folds.
SELECT l.oem, l.cell_id, l.cycle_id, l.target, l.fold, l.actual,
       (s.total - s.fold_sum) / (s.total_n - s.fold_n) AS prediction
FROM (SELECT oem, cell_id, cycle_id, fold, 'soh' AS target, soh AS actual FROM folds
      UNION ALL SELECT oem, cell_id, cycle_id, fold, 'sop', sop FROM folds) l
JOIN (SELECT target, fold, sum(actual) AS fold_sum, count(*) AS fold_n,
             sum(sum(actual)) OVER (PARTITION BY target) AS total,
             sum(count(*)) OVER (PARTITION BY target) AS total_n
      FROM (SELECT fold, 'soh' AS target, soh AS actual FROM folds
            UNION ALL SELECT fold, 'sop', sop FROM folds)
      GROUP BY target, fold) s
  ON l.target = s.target AND l.fold = s.fold
