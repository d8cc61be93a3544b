SELECT 'subjects' AS table_name, count(*) AS n_rows, count(*) AS n_ids, count(DISTINCT ddid) AS n_keys
FROM {{loaded_subjects}}
UNION ALL SELECT 'classifications', count(*), count(*), count(DISTINCT ddid) FROM {{loaded_labels}}
