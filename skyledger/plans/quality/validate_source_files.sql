SELECT file_name, line_no, reason, IF(reason = 'bad_number', bad_column, NULL) AS column_name
FROM {{judged_source_lines}}
WHERE reason IS NOT NULL
