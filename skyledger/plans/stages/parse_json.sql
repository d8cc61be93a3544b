SELECT line_no, doc_id, user_name, created_at FROM {{classification_documents}} WHERE missing IS NULL
