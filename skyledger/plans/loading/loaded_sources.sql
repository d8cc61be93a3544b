-- The sources that a load by header name stores, without their ids.
SELECT * FROM {{project_sources}}
WHERE designation NOT IN {{names_to_remove}}
QUALIFY row_number() OVER (PARTITION BY designation ORDER BY file_name, line_no) = 1
