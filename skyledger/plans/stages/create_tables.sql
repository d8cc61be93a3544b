SELECT 'sed' AS table_name, count(*) AS n_rows, count(*) AS n_ids, count(DISTINCT designation) AS n_keys
FROM sed
UNION ALL SELECT 'subjects', count(*), count(*), count(DISTINCT ddid) FROM subjects
UNION ALL SELECT 'classifications', count(*), count(*), count(DISTINCT ddid) FROM classifications
UNION ALL SELECT 'urat', count(*), count(*), count(DISTINCT file_id) FROM urat
UNION ALL SELECT cat_name, 0, 0, 0 FROM {{catalog_names}} WHERE cat_name <> 'urat'
