SELECT wise_id AS designation, string_agg(DISTINCT classified_as, ';' ORDER BY classified_as) AS classification
FROM subjects JOIN classifications USING (ddid)
WHERE wise_id IS NOT NULL AND classified_as IS NOT NULL
GROUP BY wise_id
