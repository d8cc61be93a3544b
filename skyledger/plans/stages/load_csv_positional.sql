WITH bound AS (
    SELECT file_name, line_no, cells, {{source_column_names}} AS names
    FROM {{split_source_lines}}
    WHERE NOT is_header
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
)
SELECT file_name, line_no,
    designation,
    numbers[list_position(names, 'ra')]::DECIMAL(11, 7) AS ra,
    numbers[list_position(names, 'dec')]::DECIMAL(11, 7) AS dec,
    numbers[list_position(names, 'glon')]::DECIMAL(11, 7) AS glon,
    numbers[list_position(names, 'glat')]::DECIMAL(11, 7) AS glat,
    numbers[list_position(names, 'w1mpro')] AS w1mpro,
    numbers[list_position(names, 'w1sigmpro')] AS w1sigmpro,
    numbers[list_position(names, 'w2mpro')] AS w2mpro,
    numbers[list_position(names, 'w2sigmpro')] AS w2sigmpro,
    numbers[list_position(names, 'w3mpro')] AS w3mpro,
    numbers[list_position(names, 'w3sigmpro')] AS w3sigmpro,
    numbers[list_position(names, 'w4mpro')] AS w4mpro,
    numbers[list_position(names, 'w4sigmpro')] AS w4sigmpro,
    numbers[list_position(names, 'j_m_2mass')] AS j_m_2mass,
    numbers[list_position(names, 'j_msig_2mass')] AS j_msig_2mass,
    numbers[list_position(names, 'h_m_2mass')] AS h_m_2mass,
    numbers[list_position(names, 'h_msig_2mass')] AS h_msig_2mass,
    numbers[list_position(names, 'k_m_2mass')] AS k_m_2mass,
    numbers[list_position(names, 'k_msig_2mass')] AS k_msig_2mass
FROM typed
WHERE length(designation) <= 20 AND bad_column IS NULL
