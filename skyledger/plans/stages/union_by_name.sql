SELECT * EXCLUDE (file_name, line_no) FROM {{project_sources}}
