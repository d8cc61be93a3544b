SELECT ddid, subjects.id AS subject_id, wise_id, classified_as, count(*) AS n_votes
FROM subjects JOIN classifications USING (ddid)
WHERE classified_as IS NOT NULL
GROUP BY ALL
