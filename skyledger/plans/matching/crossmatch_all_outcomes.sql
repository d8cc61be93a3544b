WITH found AS (
    SELECT file_id, cat_name, count(*) AS n, arg_min(cat_id, match_rank) AS nearest FROM {{cone_pairs}} GROUP BY ALL
), asked AS (
    SELECT id AS file_id, cat_name, cat_name = 'urat' AND EXISTS (SELECT 1 FROM urat WHERE urat.file_id = sed.id)
        AS done
    FROM sed, {{catalog_names}}
)
SELECT file_id, cat_name,
    CASE WHEN done THEN 'already_resolved' WHEN n > 0 THEN 'matched' ELSE 'not_found' END AS outcome,
    IF(done, NULL, coalesce(n, 0)) AS n_matches,
    IF(done, NULL, nearest) AS cat_id
FROM asked LEFT JOIN found USING (file_id, cat_name)
