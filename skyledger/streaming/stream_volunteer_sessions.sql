WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_name ORDER BY created_at) AS gap
    FROM {{timed_documents}}
    WHERE user_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND) OVER (PARTITION BY user_name ORDER BY created_at)
        AS session_no
    FROM gaps
)
SELECT user_name, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS n_documents, count(DISTINCT ddid) AS n_subjects
FROM numbered
GROUP BY user_name, session_no
