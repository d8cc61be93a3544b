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
FROM {{judged_source_lines}}
WHERE fault IS NULL
