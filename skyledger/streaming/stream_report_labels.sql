SELECT designation, string_agg(DISTINCT classified_as, ';' ORDER BY classified_as) AS classification,
    count(*) AS n_votes, max(label_id) AS last_label_id
FROM {{votes_on_sources}}
GROUP BY id, designation
