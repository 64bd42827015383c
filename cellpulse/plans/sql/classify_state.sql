SELECT oem, source_file, line_no, current_ma,
       CASE WHEN current_ma > 50 THEN 'Charge' WHEN current_ma < -50 THEN 'Discharge' ELSE 'Rest' END AS state
FROM tel
