SELECT * EXCLUDE (line_no) FROM {{loaded_subjects}}
