SELECT file_name, line_no, CASE
    WHEN regexp_full_match(COLUMNS('^(ra|dec|glon|glat)$'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(COLUMNS('^(ra|dec|glon|glat)$') AS DECIMAL(11, 7))
END, CASE
    WHEN regexp_full_match(COLUMNS('mpro$|2mass$'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(COLUMNS('mpro$|2mass$') AS DOUBLE))
    THEN coalesce(TRY_CAST(COLUMNS('mpro$|2mass$') AS DECIMAL(18, 7))::DOUBLE, COLUMNS('mpro$|2mass$')::DOUBLE)
END, reason
FROM {{scan_catalog_files}}
