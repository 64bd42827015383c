SELECT oem, cell_id, cycle_id, peak_power, peak_power / 26.0 AS sop FROM targets
