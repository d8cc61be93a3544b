SELECT file_name, line_no, CASE
    WHEN COLUMNS(* EXCLUDE (file_name, line_no, other_cells, reason))
        NOT IN ('', 'nan', 'NaN', 'masked', '--', '\N')
    THEN COLUMNS(* EXCLUDE (file_name, line_no, other_cells, reason))
END, other_cells, reason
FROM {{scan_catalog_files}}
