SELECT * FROM tel WHERE current_ma > 50
