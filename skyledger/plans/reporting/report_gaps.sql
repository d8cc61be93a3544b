SELECT sed.id, designation, CASE
    WHEN count(subjects.id) = 0 THEN 'no_subject' WHEN count(classifications.id) = 0 THEN 'not_classified'
    ELSE 'only_null_labels'
END AS reason, count(DISTINCT subjects.ddid) AS n_subjects
FROM sed LEFT JOIN subjects ON wise_id = designation LEFT JOIN classifications ON classifications.ddid = subjects.ddid
GROUP BY sed.id, designation
HAVING count(classified_as) = 0
