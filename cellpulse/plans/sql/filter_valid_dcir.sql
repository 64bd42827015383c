SELECT * FROM valid_edges
