WITH sources AS {{placed_sources}},
both_places AS (
    SELECT id, false AS shifted, lon, lat FROM sources
    UNION ALL SELECT id, true, ra::DOUBLE, lat + IF(lat >= 0, -30, 30) / 3600 FROM sources
), pairs AS (
    SELECT id, shifted, cat_name, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep
    FROM both_places source
    JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.003 AND source.lat + 0.003
    WHERE sep <= 10
)
SELECT cat_name, radius_arcsec, (SELECT count(*) FROM sources) AS n_sources,
    count(DISTINCT id) FILTER (sep <= radius_arcsec AND NOT shifted) AS n_matched,
    count(DISTINCT id) FILTER (sep <= radius_arcsec AND shifted) AS n_displaced
FROM (SELECT DISTINCT cat_name, unnest([1, 2, 3, 5, 10]) AS radius_arcsec FROM catalog_entries)
LEFT JOIN pairs USING (cat_name)
GROUP BY cat_name, radius_arcsec
