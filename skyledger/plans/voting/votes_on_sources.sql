-- Every vote, once for each stored source that its subject shows.
SELECT sed.id, designation, classifications.id AS label_id, classified_as
FROM sed
JOIN (SELECT DISTINCT wise_id, ddid FROM subjects) ON wise_id = designation
JOIN classifications USING (ddid)
WHERE classified_as IS NOT NULL
