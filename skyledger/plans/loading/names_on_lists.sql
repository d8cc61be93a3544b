-- Every line of every list that is a source name.
SELECT file_name, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS designation
FROM list_lines
WHERE starts_with(designation, 'J')
