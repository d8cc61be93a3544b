SELECT 'classifications' AS table_name, count(*) AS n_rows, count(*) AS n_ids, count(DISTINCT ddid) AS n_keys
FROM (SELECT ddid FROM classifications UNION ALL SELECT ddid FROM {{loaded_labels}})
