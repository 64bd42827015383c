-- Per-cycle statistics of the charging samples.
SELECT oem, cell_id, cycle_id,
       avg(voltage_mv) AS chg_v_mean, stddev_samp(voltage_mv) AS chg_v_std,
       min(voltage_mv) AS chg_v_min, max(voltage_mv) AS chg_v_max,
       avg(current_ma) AS chg_i_mean, avg(power_w) AS chg_p_mean,
       max(test_time_min) AS chg_time
FROM tel
WHERE cell_id IS NOT NULL AND cycle_id IS NOT NULL AND current_ma > 50
GROUP BY oem, cell_id, cycle_id
