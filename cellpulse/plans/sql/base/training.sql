-- Charge features joined to discharge targets, with SOH and SOP.
SELECT f.oem, f.cell_id, f.cycle_id, chg_v_mean, chg_v_std, chg_v_min, chg_v_max,
       chg_i_mean, chg_p_mean, chg_time, discharge_capacity, peak_power,
       discharge_capacity / 4800.0 AS soh, peak_power / 26.0 AS sop
FROM features f
JOIN targets t ON f.oem = t.oem AND f.cell_id = t.cell_id AND f.cycle_id = t.cycle_id
