SELECT * EXCLUDE (file_name, line_no)
FROM {{load_csv_positional}}
QUALIFY row_number() OVER (PARTITION BY designation ORDER BY file_name, line_no) = 1
