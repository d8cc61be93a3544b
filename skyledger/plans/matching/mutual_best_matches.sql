SELECT * EXCLUDE (match_rank)
FROM (
    SELECT file_id, cat_name, cat_id, sep_arcsec, match_rank,
        count(*) OVER (PARTITION BY file_id, cat_name) AS n_entries,
        count(*) OVER (PARTITION BY cat_id) AS n_sources,
        row_number() OVER (PARTITION BY cat_id ORDER BY sep_arcsec, file_id) = 1 AS is_mutual
    FROM {{pairs_in_ten_arcsec}}
    WHERE sep_arcsec <= 3
)
WHERE match_rank = 1
