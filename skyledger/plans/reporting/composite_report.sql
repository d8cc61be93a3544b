WITH labelled AS (
    SELECT wise_id AS designation,
        string_agg(DISTINCT classified_as, ';' ORDER BY classified_as) AS classification,
        first(
            [ddid, state, im_2massj, im_2massk]
            ORDER BY ddid, state NULLS FIRST, im_2massj NULLS FIRST, im_2massk NULLS FIRST
        ) AS subject
    FROM subjects JOIN classifications USING (ddid)
    WHERE classified_as IS NOT NULL
    GROUP BY wise_id
)
SELECT designation, classification,
    subject[1] AS ddid, subject[2] AS state, subject[3] AS "2mass_imagj", subject[4] AS "2mass_image_k",
    ra, dec, glon, glat, w1mpro, w2mpro, w3mpro, w4mpro, j_m_2mass, h_m_2mass, k_m_2mass,
    pmra, pmde, bmag, vmag, rmag, imag, gmag
FROM sed JOIN labelled USING (designation) LEFT JOIN {{first_stored_matches}} ON file_id = id
