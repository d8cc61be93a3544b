WITH counted AS (
    SELECT state, (SELECT count(classified_as) FROM classifications WHERE ddid = subjects.ddid) AS n
    FROM subjects
    WHERE ddid IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY ddid)
)
SELECT state, count(*) AS n_subjects, count(*) FILTER (n = 0) AS n_unvoted, sum(n)::BIGINT AS n_votes,
    median(n) AS median_votes, max(n) AS max_votes, sum(greatest(10 - n, 0))::BIGINT AS votes_needed
FROM counted
GROUP BY state
