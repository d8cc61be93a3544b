SELECT column_name,
    count(designation) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (isnan(value)) AS n_nan,
    count(*) FILTER (isinf(value)) AS n_infinite,
    count(*) FILTER (isfinite(value)) AS n_finite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    stddev_samp(value) FILTER (isfinite(value)) AS stddev_value
FROM (SELECT * FROM survey UNION ALL BY NAME SELECT NULL AS designation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    w1mpro, w1sigmpro, w2mpro, w2sigmpro, w3mpro, w3sigmpro, w4mpro, w4sigmpro, j_m_2mass, j_msig_2mass, h_m_2mass,
    h_msig_2mass, k_m_2mass, k_msig_2mass, w1snr, w4snr, w4rchi2, xscprox
))
GROUP BY column_name
