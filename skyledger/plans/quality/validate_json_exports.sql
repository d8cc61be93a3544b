SELECT table_name, line_no,
    CASE WHEN NOT is_json THEN 'not_json' WHEN missing IS NOT NULL THEN 'bad_shape' ELSE 'too_long' END AS reason,
    IF(is_json, coalesce(missing, too_long), NULL) AS field
FROM (
    SELECT 'subject_lines' AS table_name, line_no, is_json, missing, too_long FROM {{subject_documents}}
    UNION ALL SELECT 'classification_lines', line_no, is_json, missing, too_long FROM {{classification_documents}}
)
WHERE coalesce(missing, too_long) IS NOT NULL
