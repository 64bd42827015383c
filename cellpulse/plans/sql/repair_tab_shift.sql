SELECT * FROM raw_fields
