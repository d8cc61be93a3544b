SELECT cat_name, outcome, count(*) AS n_sources, sum(n_matches)::BIGINT AS n_matches
FROM {{crossmatch_all_outcomes}}
GROUP BY cat_name, outcome
