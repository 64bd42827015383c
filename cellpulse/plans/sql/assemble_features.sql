SELECT oem, cell_id, cycle_id,
       [chg_v_mean, chg_v_std, chg_v_min, chg_v_max, chg_i_mean, chg_p_mean, chg_time] AS features
FROM training WHERE chg_v_mean IS NOT NULL AND chg_v_std IS NOT NULL AND chg_v_min IS NOT NULL AND chg_v_max IS NOT NULL AND chg_i_mean IS NOT NULL AND chg_p_mean IS NOT NULL AND chg_time IS NOT NULL AND soh IS NOT NULL AND sop IS NOT NULL
