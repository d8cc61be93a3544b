-- The matches that applying a delivery adds.
SELECT id AS file_id, cat_name, first(cat_id ORDER BY sep_arcsec, cat_id) AS cat_id
FROM (
    SELECT source.id, entry.*, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM (
        SELECT id, IF(ra = 360 OR abs(dec) = 90, 0, ra::DOUBLE) AS lon, dec::DOUBLE AS lat
        FROM {{updated_sources}}
        WHERE ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90
    ) source JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
) pair
WHERE sep_arcsec <= 1 AND cat_name IN {{catalog_names}}
    AND NOT (cat_name = 'urat' AND EXISTS (SELECT 1 FROM urat WHERE urat.file_id = pair.id))
GROUP BY id, cat_name
