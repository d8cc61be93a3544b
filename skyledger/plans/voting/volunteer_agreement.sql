WITH votes AS (
    SELECT * FROM {{signed_looks}} QUALIFY line_no = max(line_no) OVER (PARTITION BY ddid, user_name)
), supported AS (
    SELECT user_name,
        (count(*) OVER (PARTITION BY ddid, classified_as) - 1) / nullif(count(*) OVER (PARTITION BY ddid) - 1, 0)
            AS support
    FROM votes
)
SELECT user_name, count(*) AS n_votes, count(support) AS n_compared, avg(support) AS agreement
FROM supported
GROUP BY user_name
