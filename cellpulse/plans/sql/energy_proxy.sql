SELECT oem, source_file, line_no, energy_mwh, capacity_mah * (voltage_mv / 1000.0) AS energy_proxy_mwh FROM tel
