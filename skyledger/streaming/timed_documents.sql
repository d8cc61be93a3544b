-- Each classification document once: its first well-formed line with an id and a real time.
SELECT * FROM {{classification_documents}}
WHERE missing IS NULL AND doc_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY doc_id)
