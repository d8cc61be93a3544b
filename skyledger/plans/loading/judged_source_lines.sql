-- Every data line of the source files, bound by header name, with the first reason for rejecting it.
WITH lines AS {{split_source_lines}},
bound AS (
    SELECT data.file_name, data.line_no, data.cells, header.cells AS names
    FROM lines data JOIN lines header ON header.file_name = data.file_name AND header.is_header
    WHERE NOT data.is_header
), cells AS (
    SELECT file_name, line_no, place, names[place] AS name,
        IF(cells[place] IN ('', 'nan', 'NaN', 'masked', '--', '\N'), NULL, cells[place]) AS text
    FROM (SELECT *, unnest(generate_series(1, greatest(len(names), 1))) AS place FROM bound)
), numbers AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
        WHEN name IN ('ra', 'dec', 'glon', 'glat') THEN TRY_CAST(text AS DECIMAL(11, 7))::DOUBLE
        WHEN isfinite(TRY_CAST(text AS DOUBLE)) THEN coalesce(TRY_CAST(text AS DECIMAL(18, 7))::DOUBLE, text::DOUBLE)
    END AS number
    FROM cells
), typed AS (
    SELECT file_name, line_no,
        any_value(text) FILTER (name = 'designation') AS designation,
        arg_min(name, place) FILTER (name <> 'designation' AND text IS NOT NULL AND number IS NULL) AS bad_column,
        list(name ORDER BY place) AS names,
        list(number ORDER BY place) AS numbers
    FROM numbers
    GROUP BY file_name, line_no
), faults AS (
    SELECT typed.*, CASE
        WHEN bound.names IS NULL OR list_unique(bound.names) < len(bound.names)
            OR NOT list_has_all({{source_column_names}}, bound.names) THEN 'bad_header'
        WHEN cells IS NULL OR len(cells) <> len(bound.names) THEN 'cell_count'
        WHEN designation IS NULL THEN 'no_name'
        WHEN length(designation) > 20 THEN 'long_name'
        WHEN bad_column IS NOT NULL THEN 'bad_number'
    END AS fault
    FROM typed JOIN bound USING (file_name, line_no)
)
SELECT *, coalesce(fault, CASE
    WHEN row_number() OVER (PARTITION BY designation, fault ORDER BY file_name, line_no) > 1 THEN 'repeated_name'
END) AS reason
FROM faults
