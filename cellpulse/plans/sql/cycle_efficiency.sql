SELECT *, discharge_mah / NULLIF(charge_mah, 0) AS coulombic_efficiency,
       discharge_mwh / NULLIF(charge_mwh, 0) AS energy_efficiency
FROM (SELECT oem, cell_id, cycle_id,
             max(capacity_mah) FILTER (current_ma > 50) AS charge_mah,
             max(capacity_mah) FILTER (current_ma < -50) AS discharge_mah,
             max(energy_mwh) FILTER (current_ma > 50) AS charge_mwh,
             max(energy_mwh) FILTER (current_ma < -50) AS discharge_mwh
      FROM tel WHERE cell_id IS NOT NULL AND cycle_id IS NOT NULL
      GROUP BY oem, cell_id, cycle_id
      HAVING count(*) FILTER (current_ma > 50) > 0 AND count(*) FILTER (current_ma < -50) > 0)
