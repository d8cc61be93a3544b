SELECT ddid, state, wise_id, updated_at, line_no, count(*) OVER (PARTITION BY ddid) AS n_lines
FROM {{subject_documents}}
WHERE missing IS NULL
QUALIFY row_number() OVER (PARTITION BY ddid ORDER BY updated_at DESC NULLS LAST, line_no DESC) = 1
