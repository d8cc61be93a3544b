SELECT file_name, line_no,
    any_value(cell) FILTER (column_name = 'designation') AS designation,
    TRY_CAST(any_value(cell) FILTER (column_name = 'ra') AS DECIMAL(11, 7)) AS ra,
    TRY_CAST(any_value(cell) FILTER (column_name = 'dec') AS DECIMAL(11, 7)) AS dec,
    TRY_CAST(any_value(cell) FILTER (column_name = 'glon') AS DECIMAL(11, 7)) AS glon,
    TRY_CAST(any_value(cell) FILTER (column_name = 'glat') AS DECIMAL(11, 7)) AS glat,
    round(any_value(cell_number) FILTER (column_name = 'w1mpro'), 7) AS w1mpro,
    round(any_value(cell_number) FILTER (column_name = 'w1sigmpro'), 7) AS w1sigmpro,
    round(any_value(cell_number) FILTER (column_name = 'w2mpro'), 7) AS w2mpro,
    round(any_value(cell_number) FILTER (column_name = 'w2sigmpro'), 7) AS w2sigmpro,
    round(any_value(cell_number) FILTER (column_name = 'w3mpro'), 7) AS w3mpro,
    round(any_value(cell_number) FILTER (column_name = 'w3sigmpro'), 7) AS w3sigmpro,
    round(any_value(cell_number) FILTER (column_name = 'w4mpro'), 7) AS w4mpro,
    round(any_value(cell_number) FILTER (column_name = 'w4sigmpro'), 7) AS w4sigmpro,
    round(any_value(cell_number) FILTER (column_name = 'j_m_2mass'), 7) AS j_m_2mass,
    round(any_value(cell_number) FILTER (column_name = 'j_msig_2mass'), 7) AS j_msig_2mass,
    round(any_value(cell_number) FILTER (column_name = 'h_m_2mass'), 7) AS h_m_2mass,
    round(any_value(cell_number) FILTER (column_name = 'h_msig_2mass'), 7) AS h_msig_2mass,
    round(any_value(cell_number) FILTER (column_name = 'k_m_2mass'), 7) AS k_m_2mass,
    round(any_value(cell_number) FILTER (column_name = 'k_msig_2mass'), 7) AS k_msig_2mass,
    coalesce(list(concat(column_name, '=', cell) ORDER BY column_no) FILTER (NOT is_known), []) AS other_cells,
    CASE
        WHEN designation IS NULL THEN 'no_name'
        WHEN length(designation) > 20 THEN 'long_name'
        WHEN bool_or(is_known AND column_name != 'designation' AND cell IS NOT NULL AND cell_number IS NULL)
            THEN 'bad_number'
    END AS reason
FROM (
    SELECT *, list_contains(names, column_name) IS TRUE AS is_known
    FROM {{read_fixed_width_tables}}, {{source_column_names}}
)
GROUP BY file_name, line_no
