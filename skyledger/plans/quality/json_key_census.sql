WITH RECURSIVE lines AS (
    SELECT 'subject_lines' AS table_name, line_no, line FROM subject_lines
    UNION ALL SELECT 'classification_lines', line_no, line FROM classification_lines
), visited AS (
    SELECT table_name, line_no, NULL::VARCHAR AS path, CASE WHEN json_valid(line) THEN line::JSON END AS node
    FROM lines
    WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT table_name, line_no,
        IF(json_type(node) = 'ARRAY', visited.path || '[]', concat_ws('.', visited.path, child.key)), child.value
    FROM visited, json_each(node) child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT table_name, path, CASE coalesce(json_type(node), 'NULL')
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'NULL' THEN 'null' ELSE 'number'
END AS json_type, count(*) AS n_values, count(DISTINCT line_no) AS n_lines, min(line_no) AS first_line_no
FROM visited
WHERE path IS NOT NULL
GROUP BY ALL
