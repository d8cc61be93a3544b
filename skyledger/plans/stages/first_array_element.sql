SELECT line_no, ddid FROM {{classification_documents}} WHERE missing IS NULL
