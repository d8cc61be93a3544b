WITH matched AS (
    SELECT file_id AS id, count(*) AS n_catalogs,
        max(fuv) FILTER (cat_name = 'ais') AS fuv,
        max(nuv) FILTER (cat_name = 'ais') AS nuv,
        max(btmag) FILTER (cat_name = 'hip_main') AS btmag,
        max(vtmag) FILTER (cat_name = 'hip_main') AS vtmag,
        max(hpmag) FILTER (cat_name = 'hip') AS hpmag,
        max(bmag) FILTER (cat_name = 'urat') AS bmag,
        max(vmag) FILTER (cat_name = 'urat') AS vmag,
        max(gmag) FILTER (cat_name = 'urat') AS gmag,
        max(rmag) FILTER (cat_name = 'urat') AS rmag,
        max(imag) FILTER (cat_name = 'urat') AS imag,
        max(r) FILTER (cat_name = 'iphas') AS r,
        max(i) FILTER (cat_name = 'iphas') AS i,
        max(ha) FILTER (cat_name = 'iphas') AS ha
    FROM {{stored_counterparts}}
    WHERE cat_name IN {{catalog_names}}
    GROUP BY file_id
), listed AS (
    SELECT id, designation, n_catalogs, [
        IF(isfinite(value), coalesce(TRY_CAST(value::VARCHAR AS DECIMAL(18, 7))::DOUBLE, value), NULL) FOR value IN [
            fuv, nuv, btmag, vtmag, hpmag, bmag, vmag, gmag, rmag, imag, r, i, ha, j_m_2mass, h_m_2mass, k_m_2mass,
            w1mpro, w2mpro, w3mpro, w4mpro
        ]
    ] AS m
    FROM sed LEFT JOIN matched USING (id)
)
SELECT id, designation,
    m[1] AS fuv, m[2] AS nuv, m[3] AS btmag, m[4] AS vtmag, m[5] AS hpmag, m[6] AS bmag, m[7] AS vmag,
    m[8] AS gmag, m[9] AS rmag, m[10] AS imag, m[11] AS r, m[12] AS i, m[13] AS ha, m[14] AS j_m_2mass,
    m[15] AS h_m_2mass, m[16] AS k_m_2mass, m[17] AS w1mpro, m[18] AS w2mpro, m[19] AS w3mpro, m[20] AS w4mpro,
    list_count(m)::INT AS n_bands, coalesce(n_catalogs, 0)::INT AS n_catalogs
FROM listed
