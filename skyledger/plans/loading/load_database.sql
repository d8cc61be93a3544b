WITH sources AS {{loaded_sources}},
pairs AS (
    SELECT source.designation, entry.*, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM (
        SELECT designation, ra::DOUBLE AS lon, dec::DOUBLE AS lat
        FROM sources
        WHERE ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90
    ) source JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
    WHERE sep_arcsec <= 1
), stored AS (
    SELECT 'sed' AS table_name, designation AS key FROM sources
    UNION ALL SELECT 'subjects', ddid FROM {{loaded_subjects}}
    UNION ALL SELECT 'classifications', ddid FROM {{loaded_labels}}
    UNION ALL SELECT DISTINCT cat_name, designation FROM pairs WHERE cat_name IN {{catalog_names}}
)
SELECT table_name, count(key) AS n_rows, count(key) AS n_ids, count(DISTINCT key) AS n_keys
FROM (SELECT unnest(['sed', 'subjects', 'classifications']) AS table_name UNION ALL {{catalog_names}})
LEFT JOIN stored USING (table_name)
GROUP BY table_name
