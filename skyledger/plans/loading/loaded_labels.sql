-- The label rows that a load stores, without their ids.
SELECT line_no, ddid, unnest(labels, recursive := true)
FROM {{classification_documents}}
WHERE missing IS NULL AND too_long IS NULL
