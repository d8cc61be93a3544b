WITH shares AS {{subject_label_shares}},
voted AS (
    SELECT wise_id, ddid, sum(n)::BIGINT AS n_votes, first(classified_as ORDER BY n DESC, classified_as) AS top
    FROM (SELECT DISTINCT wise_id, ddid FROM subjects WHERE wise_id <> '') JOIN shares USING (ddid)
    GROUP BY wise_id, ddid
), twins AS MATERIALIZED (
    SELECT a.wise_id, a.ddid AS ddid_a, b.ddid AS ddid_b, a.n_votes AS n_votes_a, b.n_votes AS n_votes_b,
        a.top = b.top AS same_top
    FROM voted a JOIN voted b ON a.wise_id = b.wise_id AND a.ddid < b.ddid
)
SELECT wise_id, ddid_a, ddid_b, n_votes_a, n_votes_b, sum(least(x.share, coalesce(y.share, 0))) AS overlap, same_top
FROM twins
JOIN shares x ON x.ddid = ddid_a
LEFT JOIN shares y ON y.ddid = ddid_b AND y.classified_as = x.classified_as
GROUP BY ALL
