WITH names AS (
    SELECT file_name, designation, count(*) AS n FROM {{names_on_lists}} GROUP BY ALL
), files AS (
    SELECT file_name,
        arg_min(TRY_CAST(regexp_extract(line, '^\s*\\RowsRetrieved\s*=\s*(\d{1,18})\s*$', 1) AS BIGINT), line_no)
            AS declared_rows
    FROM list_lines
    WHERE starts_with(file_name, 'remove_') OR starts_with(file_name, 'watch_')
    GROUP BY file_name
), judged AS (
    SELECT *, designation IN (SELECT designation FROM sed) AS is_stored, EXISTS (
        SELECT 1 FROM names other
        WHERE other.designation = names.designation AND other.file_name <> names.file_name
            AND starts_with(other.file_name, 'remove_')
    ) AS is_elsewhere
    FROM names
)
SELECT file_name, declared_rows, coalesce(sum(n), 0)::BIGINT AS n_names, count(designation) AS n_distinct,
    declared_rows = n_names AS count_ok,
    count(*) FILTER (NOT regexp_full_match(designation, 'J\d{6}\.\d\d[+-]\d{6}\.\d')) AS n_malformed,
    count(*) FILTER (is_elsewhere) AS n_listed_elsewhere,
    count(*) FILTER (is_stored) AS n_stored
FROM files LEFT JOIN judged USING (file_name)
GROUP BY file_name, declared_rows
