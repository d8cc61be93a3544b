WITH headers AS (
    SELECT file_name, list(line ORDER BY line_no)[1:4] AS header, list(line_no ORDER BY line_no)[4] AS header_end
    FROM list_lines
    WHERE line LIKE '|%'
    GROUP BY file_name
), bars AS (
    SELECT *, [place FOR place IN generate_series(1, length(header[1])) IF header[1][place] = '|'] AS bars FROM headers
), cut AS (
    SELECT file_name, line_no, column_no, [
        nullif(regexp_replace(text[bars[column_no] + 1:bars[column_no + 1] - 1], '^[\s\v]+|[\s\v]+$', '', 'g'), '')
        FOR text IN list_append(header, line)
    ] AS cells
    FROM (SELECT *, unnest(range(1, len(bars))) AS column_no FROM bars) JOIN list_lines USING (file_name)
    WHERE line_no > header_end AND line[1] NOT IN ('|', '\') AND NOT regexp_full_match(line, '[\s\v]*')
)
SELECT file_name, line_no, column_no::INT AS column_no,
    cells[1] AS column_name, cells[2] AS column_type, cells[3] AS unit, nullif(cells[5], cells[4]) AS cell,
    CASE WHEN column_type IN ('int', 'double') AND isfinite(TRY_CAST(cell AS DOUBLE))
        AND regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN cell::DOUBLE END
            AS cell_number
FROM cut
