SELECT table_name, id, column_name, length(value)::INT AS n_chars,
    CASE WHEN column_name = 'ddid' THEN 24 WHEN column_name LIKE 'im%' THEN 100 ELSE 20 END AS max_chars
FROM (
    SELECT 'sed' AS table_name, id, 'designation' AS column_name, designation AS value FROM sed
    UNION ALL SELECT 'subjects', * FROM (UNPIVOT subjects ON COLUMNS(* EXCLUDE (id)))
    UNION ALL SELECT 'classifications', * FROM (UNPIVOT classifications ON COLUMNS(* EXCLUDE (id)))
)
WHERE n_chars > max_chars
