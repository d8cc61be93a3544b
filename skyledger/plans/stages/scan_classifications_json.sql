SELECT line_no, doc_id,
    CASE
        WHEN NOT is_json THEN 'not_json' WHEN missing IS NOT NULL THEN 'bad_shape' WHEN too_long IS NOT NULL THEN 'too_long'
    END AS reason,
    IF(is_json, coalesce(missing, too_long), NULL) AS field
FROM {{classification_documents}}
