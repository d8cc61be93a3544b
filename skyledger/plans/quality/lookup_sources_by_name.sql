SELECT designation, n_mentions, id, ra, dec, w1mpro, w4mpro,
    EXISTS (SELECT 1 FROM urat WHERE file_id = sed.id) AS has_match,
    designation IN {{names_to_remove}} AS is_listed
FROM (
    SELECT designation, count(*) AS n_mentions FROM {{names_on_lists}}
        WHERE starts_with(file_name, 'watch_') GROUP BY ALL
) LEFT JOIN sed USING (designation)
