-- The subject rows that a load stores, without their ids.
SELECT line_no, ddid, wise_id, state, im_2massj, im_2massk
FROM {{subject_documents}}
WHERE missing IS NULL AND too_long IS NULL
