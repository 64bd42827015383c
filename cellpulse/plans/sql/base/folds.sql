-- OEM1's complete training rows in contiguous, unshuffled folds of five.
SELECT oem, cell_id, cycle_id, soh, sop,
       CAST(CASE WHEN i < (n % 5) * (n // 5 + 1) THEN i // (n // 5 + 1)
                 ELSE (n % 5) + (i - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM (SELECT *, row_number() OVER (ORDER BY cell_id, cycle_id) - 1 AS i, count(*) OVER () AS n
      FROM training WHERE oem = 'OEM1' AND chg_v_mean IS NOT NULL AND chg_v_std IS NOT NULL AND chg_v_min IS NOT NULL AND chg_v_max IS NOT NULL AND chg_i_mean IS NOT NULL AND chg_p_mean IS NOT NULL AND chg_time IS NOT NULL AND soh IS NOT NULL AND sop IS NOT NULL)
