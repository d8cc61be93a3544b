-- The well-formed classification lines that have a volunteer and a label, with their first label.
SELECT line_no, ddid, user_name, list_any_value([item.classified_as FOR item IN labels]) AS classified_as
FROM {{classification_documents}}
WHERE missing IS NULL AND user_name IS NOT NULL AND classified_as IS NOT NULL
