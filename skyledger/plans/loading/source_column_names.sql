-- The columns of a source file, in their standard order.
SELECT [
    'designation', 'ra', 'dec', 'glon', 'glat', 'w1mpro', 'w1sigmpro', 'w2mpro', 'w2sigmpro', 'w3mpro',
    'w3sigmpro', 'w4mpro', 'w4sigmpro', 'j_m_2mass', 'j_msig_2mass', 'h_m_2mass', 'h_msig_2mass', 'k_m_2mass',
    'k_msig_2mass'
] AS names
