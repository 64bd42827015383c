-- Per-cell best discharge capacity and median edge resistance.
SELECT c.oem, c.cell_id, c.capacity_mah, d.dcir_ohm
FROM (SELECT oem, cell_id, max(capacity_mah) AS capacity_mah
      FROM tel WHERE cell_id IS NOT NULL AND current_ma < -50 GROUP BY oem, cell_id) c
JOIN (SELECT oem, cell_id, median(dcir_ohm) AS dcir_ohm
      FROM valid_edges GROUP BY oem, cell_id) d
  ON c.oem = d.oem AND c.cell_id = d.cell_id
