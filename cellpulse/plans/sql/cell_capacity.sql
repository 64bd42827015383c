SELECT oem, cell_id, max(capacity_mah) AS capacity_mah FROM tel WHERE cell_id IS NOT NULL AND current_ma < -50 GROUP BY oem, cell_id
