WITH RECURSIVE votes AS (
    SELECT * FROM {{signed_looks}} QUALIFY line_no = max(line_no) OVER (PARTITION BY ddid, user_name)
), weighted AS (
    SELECT 0 AS pass, ddid, user_name, classified_as, 1::DOUBLE AS weight FROM votes
    UNION ALL
    SELECT pass + 1, ddid, user_name, classified_as, avg(share) OVER (PARTITION BY user_name)
    FROM (
        SELECT *, sum(weight) OVER (PARTITION BY ddid, classified_as) / sum(weight) OVER (PARTITION BY ddid) AS share
        FROM weighted
        WHERE pass < 10
    )
)
SELECT ddid, classified_as, count(*) AS n_votes, sum(weight) / sum(sum(weight)) OVER (PARTITION BY ddid)
    AS weighted_share
FROM weighted
WHERE pass = 10
GROUP BY ddid, classified_as
