-- Every header and non-blank line of the source files with its cells, which are null if the quoting is broken.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM source_lines
)
SELECT file_name, line_no, is_header,
    CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        regexp_replace(IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '^[\s\v]+|[\s\v]+$', '', 'g')
        FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS cells
FROM lines
WHERE is_header OR NOT regexp_full_match(text, '[\s\v]*')
