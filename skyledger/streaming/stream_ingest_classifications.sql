SELECT doc_id, label.annotation_no, line_no, ddid, label.classified_as
FROM (
    SELECT * FROM {{classification_documents}}
    WHERE missing IS NULL AND too_long IS NULL AND doc_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY doc_id)
), unnest(labels) given(label)
