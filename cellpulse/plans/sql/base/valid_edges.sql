-- Edges with a plausible resistance.
SELECT * FROM edges WHERE dcir_ohm > 0 AND dcir_ohm < 1.5
