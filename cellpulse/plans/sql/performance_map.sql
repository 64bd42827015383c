SELECT oem, cell_id, dcir_ohm, capacity_mah FROM cells
