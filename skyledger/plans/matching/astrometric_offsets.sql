SELECT pair.cat_name, least(floor(dec::DOUBLE / 30) * 30, 60)::INT AS zone_low, count(*) AS n_matches,
    median(CASE
        WHEN raj2000 - ra >= 180 THEN raj2000 - ra - 360 WHEN raj2000 - ra < -180 THEN raj2000 - ra + 360
        ELSE raj2000 - ra
    END * cos(radians(dec)) * 3600) AS median_east,
    median((dej2000 - dec) * 3600) AS median_north,
    median(sep_arcsec) AS median_sep
FROM {{cone_pairs}} pair JOIN sed ON sed.id = file_id JOIN catalog_entries USING (cat_id)
WHERE match_rank = 1
GROUP BY ALL
