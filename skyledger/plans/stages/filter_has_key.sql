SELECT line_no, unnest(labels, recursive := true) FROM {{classification_documents}} WHERE missing IS NULL
