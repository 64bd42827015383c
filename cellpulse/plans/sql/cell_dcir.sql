SELECT oem, cell_id, count(*) AS n_edges, median(dcir_ohm) AS dcir_ohm FROM valid_edges GROUP BY oem, cell_id
