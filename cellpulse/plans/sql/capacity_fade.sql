SELECT t.oem, t.cell_id, t.cycle_id, t.discharge_capacity, b.base_cycle_id, b.base_capacity,
       t.discharge_capacity / b.base_capacity AS retention
FROM targets t
JOIN (
  SELECT oem, cell_id, min(cycle_id) AS base_cycle_id,
         arg_min(discharge_capacity, cycle_id) AS base_capacity
  FROM targets
  WHERE discharge_capacity > 0
  GROUP BY oem, cell_id
) b ON t.oem = b.oem AND t.cell_id = b.cell_id
