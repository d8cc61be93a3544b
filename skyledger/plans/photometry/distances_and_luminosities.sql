SELECT id, cat_id, 1000 / plx AS distance_pc,
    IF(isfinite(k_m_2mass), k_m_2mass + 5 * log10(plx) - 10, NULL) AS absolute_k,
    IF(isfinite(k_m_2mass) AND isfinite(hpmag), hpmag - k_m_2mass, NULL) AS color,
    IF(isfinite(pmra) AND isfinite(pmde), 4.74047 * sqrt(pmra * pmra + pmde * pmde) / plx, NULL) AS speed_km_s
FROM {{cone_pairs}} pair JOIN sed ON id = file_id JOIN catalog_entries USING (cat_id)
WHERE pair.cat_name = 'hip' AND match_rank = 1 AND isfinite(plx) AND plx > 0
