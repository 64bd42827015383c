-- Raw log lines without the carriage return, split on tabs.
SELECT oem, archive, member, line_no, line,
       string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
       list_transform(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: trim(x))
         = ['0', '1', '2', '3', '4', '5', '6', '7', '8', '9', '10', '11'] AS is_header
FROM raw_log_lines
