SELECT key_name, key_value, count(*) AS n_rows, count(DISTINCT variant) AS n_variants,
    min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'sed.designation' AS key_name, designation::VARCHAR AS key_value, id, row(*COLUMNS(* EXCLUDE (id)))::VARCHAR AS variant
    FROM sed
    UNION ALL SELECT 'subjects.ddid', ddid::VARCHAR, id, row(*COLUMNS(* EXCLUDE (id)))::VARCHAR FROM subjects
    UNION ALL SELECT 'subjects.wise_id', wise_id::VARCHAR, id, row(*COLUMNS(* EXCLUDE (id)))::VARCHAR FROM subjects
    UNION ALL SELECT 'urat.file_id', file_id::VARCHAR, id, row(*COLUMNS(* EXCLUDE (id)))::VARCHAR FROM urat
)
WHERE key_value IS NOT NULL
GROUP BY key_name, key_value
HAVING count(*) > 1
