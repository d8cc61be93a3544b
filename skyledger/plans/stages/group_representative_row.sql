SELECT wise_id AS designation, ddid, state, im_2massj AS "2mass_imagj", im_2massk AS "2mass_image_k"
FROM subjects
WHERE wise_id IS NOT NULL AND ddid IN (SELECT ddid FROM {{filter_labelled}})
QUALIFY row_number() OVER (
    PARTITION BY wise_id ORDER BY ddid, state NULLS FIRST, im_2massj NULLS FIRST, im_2massk NULLS FIRST
) = 1
