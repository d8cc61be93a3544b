SELECT cat_name AS table_name, count(present) AS n_rows, count(present) AS n_ids, count(DISTINCT file_id) AS n_keys
FROM {{catalog_names}} LEFT JOIN (
    SELECT cat_name, file_id, true AS present FROM {{crossmatch_all_outcomes}} WHERE outcome = 'matched'
    UNION ALL SELECT 'urat', file_id, true FROM urat
) USING (cat_name)
GROUP BY cat_name
