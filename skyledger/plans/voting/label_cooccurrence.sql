WITH tallies AS (SELECT *, count(*) OVER (PARTITION BY classified_as) AS reach FROM {{subject_label_shares}})
SELECT a.classified_as AS label_a, b.classified_as AS label_b, count(*) AS n_both,
    count(*) / (a.reach + b.reach - count(*)) AS jaccard, sum(a.n * b.n)::BIGINT AS n_vote_pairs
FROM tallies a JOIN tallies b ON a.ddid = b.ddid AND a.classified_as < b.classified_as
GROUP BY label_a, label_b, a.reach, b.reach
