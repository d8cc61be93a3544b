SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_documents,
    count(*) FILTER (user_name IS NULL) AS n_anonymous, count(DISTINCT user_name) AS n_volunteers,
    count(DISTINCT ddid) AS n_subjects, sum(list_count([item.classified_as FOR item IN labels]))::BIGINT AS n_labels
FROM {{timed_documents}}
GROUP BY hour_start
