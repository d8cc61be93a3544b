SELECT designation, subjects.id AS subject_id, ddid, state, sed.id AS source_id
FROM sed JOIN subjects ON wise_id = designation
