SELECT line_no, annotation_no, wise_id, ddid, classified_as
FROM (SELECT line_no, ddid, unnest(labels, recursive := true) FROM {{classification_documents}} WHERE missing IS NULL)
JOIN (SELECT DISTINCT ddid, wise_id FROM {{subject_documents}} WHERE missing IS NULL) USING (ddid)
WHERE classified_as IS NOT NULL AND wise_id IS NOT NULL
