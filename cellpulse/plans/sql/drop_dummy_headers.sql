SELECT oem, archive, member, line_no, line FROM raw_split WHERE NOT is_header
