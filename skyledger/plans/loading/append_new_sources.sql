SELECT (SELECT coalesce(max(id), 0) FROM sed) + row_number() OVER (ORDER BY file_name, line_no) AS id,
    * EXCLUDE (file_name, line_no)
FROM {{loaded_sources}}
WHERE designation NOT IN (SELECT designation FROM sed)
