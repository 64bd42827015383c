SELECT * FROM tel WHERE oem IN (SELECT oem FROM oem_sources)
