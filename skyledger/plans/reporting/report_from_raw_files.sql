WITH sources AS {{loaded_sources}},
pairs AS (
    SELECT source.designation, entry.*, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM (
        SELECT designation, ra::DOUBLE AS lon, dec::DOUBLE AS lat
        FROM sources
        WHERE ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90
    ) source JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
    WHERE sep_arcsec <= 1
), nearest AS (
    SELECT designation, first(cat_id ORDER BY sep_arcsec, cat_id) AS cat_id
    FROM pairs
    WHERE cat_name = 'urat'
    GROUP BY designation
), labelled AS (
    SELECT wise_id AS designation,
        string_agg(DISTINCT classified_as, ';' ORDER BY classified_as) AS classification,
        first(
            [ddid, state, im_2massj, im_2massk]
            ORDER BY ddid, state NULLS FIRST, im_2massj NULLS FIRST, im_2massk NULLS FIRST
        ) AS subject
    FROM {{loaded_subjects}} JOIN {{loaded_labels}} USING (ddid)
    WHERE classified_as IS NOT NULL
    GROUP BY wise_id
)
SELECT designation, classification,
    subject[1] AS ddid, subject[2] AS state, subject[3] AS "2mass_imagj", subject[4] AS "2mass_image_k",
    ra, dec, glon, glat, w1mpro, w2mpro, w3mpro, w4mpro, j_m_2mass, h_m_2mass, k_m_2mass,
    pmra, pmde, bmag, vmag, rmag, imag, gmag
FROM sources JOIN labelled USING (designation)
LEFT JOIN nearest USING (designation) LEFT JOIN {{cleaned_entries}} USING (cat_id)
