SELECT oem, cell_id, cycle_id, discharge_capacity, discharge_capacity / 4800.0 AS soh FROM targets
