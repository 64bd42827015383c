SELECT * FROM cells WHERE oem IN (SELECT oem FROM oem_sources)
