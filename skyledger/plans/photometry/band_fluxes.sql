SELECT id, band, wavelength::DOUBLE AS wavelength_um, zero_point * pow(10, -0.4 * magnitude) AS flux_jy,
    IF(isfinite(error) AND error >= 0, 0.4 * ln(10) * flux_jy * error, NULL) AS flux_error_jy
FROM sed, LATERAL (VALUES
    ('j', j_m_2mass, j_msig_2mass, 1.24, 1594),
    ('h', h_m_2mass, h_msig_2mass, 1.66, 1024),
    ('k', k_m_2mass, k_msig_2mass, 2.16, 666.7),
    ('w1', w1mpro, w1sigmpro, 3.35, 309.5),
    ('w2', w2mpro, w2sigmpro, 4.6, 171.8),
    ('w3', w3mpro, w3sigmpro, 11.6, 31.67),
    ('w4', w4mpro, w4sigmpro, 22.1, 8.363)
) bands(band, magnitude, error, wavelength, zero_point)
WHERE magnitude BETWEEN -30 AND 50 AND NOT isnan(magnitude)
