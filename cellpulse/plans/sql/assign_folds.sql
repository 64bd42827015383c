SELECT oem, cell_id, cycle_id, fold FROM folds
