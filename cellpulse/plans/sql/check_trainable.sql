SELECT 'OEM1' AS oem, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (chg_v_mean IS NOT NULL AND chg_v_std IS NOT NULL AND chg_v_min IS NOT NULL AND chg_v_max IS NOT NULL AND chg_i_mean IS NOT NULL AND chg_p_mean IS NOT NULL AND chg_time IS NOT NULL AND soh IS NOT NULL AND sop IS NOT NULL)) AS n_incomplete,
       CASE WHEN count(*) = 0 THEN 'empty'
            WHEN count(*) - count(*) FILTER (WHERE NOT (chg_v_mean IS NOT NULL AND chg_v_std IS NOT NULL AND chg_v_min IS NOT NULL AND chg_v_max IS NOT NULL AND chg_i_mean IS NOT NULL AND chg_p_mean IS NOT NULL AND chg_time IS NOT NULL AND soh IS NOT NULL AND sop IS NOT NULL)) < 5 THEN 'too_few'
            ELSE 'trainable' END AS status
FROM training WHERE oem = 'OEM1'
