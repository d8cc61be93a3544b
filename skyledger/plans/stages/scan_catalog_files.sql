WITH lines AS {{split_source_lines}}
SELECT data.file_name, data.line_no,
    data.cells[list_position(header.cells, 'designation')] AS designation,
    data.cells[list_position(header.cells, 'ra')] AS ra,
    data.cells[list_position(header.cells, 'dec')] AS dec,
    data.cells[list_position(header.cells, 'glon')] AS glon,
    data.cells[list_position(header.cells, 'glat')] AS glat,
    data.cells[list_position(header.cells, 'w1mpro')] AS w1mpro,
    data.cells[list_position(header.cells, 'w1sigmpro')] AS w1sigmpro,
    data.cells[list_position(header.cells, 'w2mpro')] AS w2mpro,
    data.cells[list_position(header.cells, 'w2sigmpro')] AS w2sigmpro,
    data.cells[list_position(header.cells, 'w3mpro')] AS w3mpro,
    data.cells[list_position(header.cells, 'w3sigmpro')] AS w3sigmpro,
    data.cells[list_position(header.cells, 'w4mpro')] AS w4mpro,
    data.cells[list_position(header.cells, 'w4sigmpro')] AS w4sigmpro,
    data.cells[list_position(header.cells, 'j_m_2mass')] AS j_m_2mass,
    data.cells[list_position(header.cells, 'j_msig_2mass')] AS j_msig_2mass,
    data.cells[list_position(header.cells, 'h_m_2mass')] AS h_m_2mass,
    data.cells[list_position(header.cells, 'h_msig_2mass')] AS h_msig_2mass,
    data.cells[list_position(header.cells, 'k_m_2mass')] AS k_m_2mass,
    data.cells[list_position(header.cells, 'k_msig_2mass')] AS k_msig_2mass,
    [
        concat(header.cells[place], '=', data.cells[place])
        FOR place IN generate_series(1, len(data.cells))
        IF header.cells[place] IS NULL OR NOT list_contains(known.names, header.cells[place])
            OR list_position(header.cells, header.cells[place]) < place
    ] AS other_cells,
    IF(fault IN ('bad_header', 'cell_count'), fault, NULL) AS reason
FROM lines data JOIN lines header ON header.file_name = data.file_name AND header.is_header
JOIN {{judged_source_lines}} judged ON judged.file_name = data.file_name AND judged.line_no = data.line_no,
    {{source_column_names}} known
WHERE NOT data.is_header
