SELECT oem, dataset_id, cell_id, cycle_id, step_id, record_id, ts, test_time_min,
       voltage_mv, current_ma, capacity_mah, energy_mwh, power_w
FROM tel
