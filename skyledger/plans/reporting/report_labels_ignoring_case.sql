SELECT sed.id, designation, string_agg(DISTINCT label, ';' ORDER BY label) AS classification,
    count(DISTINCT label) AS n_labels
FROM sed
JOIN subjects ON lower(rtrim(wise_id, ' ')) = lower(rtrim(designation, ' '))
JOIN (SELECT ddid, lower(rtrim(classified_as, ' ')) AS label FROM classifications) labels
    ON lower(rtrim(labels.ddid, ' ')) = lower(rtrim(subjects.ddid, ' '))
WHERE label IS NOT NULL
GROUP BY sed.id, designation
