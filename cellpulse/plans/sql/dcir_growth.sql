SELECT oem, cell_id, cycle_id, n_edges, dcir_ohm,
       dcir_ohm / first_value(dcir_ohm) OVER (PARTITION BY oem, cell_id ORDER BY cycle_id) AS growth
FROM (SELECT oem, cell_id, cycle_id, count(*) AS n_edges, median(dcir_ohm) AS dcir_ohm
      FROM valid_edges WHERE cycle_id IS NOT NULL GROUP BY oem, cell_id, cycle_id)
