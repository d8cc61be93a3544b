WITH steps AS (
    SELECT cat_id, cat_name, lon, lat, radians(raj2000) AS a, radians(dej2000) AS d,
        (isfinite(pmra) AND isfinite(pmde)) IS TRUE AS moves,
        IF(moves, radians(pmra / 3.6e6) * 10.5, 0) AS east, IF(moves, radians(pmde / 3.6e6) * 10.5, 0) AS north
    FROM {{placed_entries}}
    WHERE cat_name IN ('hip', 'urat')
), moved AS (
    SELECT cat_id,
        IF(moves, degrees(a + atan2(east, cos(d) - north * sin(d))), lon) AS lon,
        IF(moves, degrees(atan2(sin(d) + north * cos(d), sqrt(pow(east, 2) + pow(cos(d) - north * sin(d), 2)))), lat)
            AS lat
    FROM steps
)
SELECT source.id AS file_id, cat_name, cat_id,
    7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(moved.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(moved.lat)) * pow(sin(radians(moved.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec,
    7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(steps.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(steps.lat)) * pow(sin(radians(steps.lon - source.lon) / 2), 2)
    )))) AS unmoved_arcsec,
    unmoved_arcsec > 1 AS is_recovered
FROM {{placed_sources}} source
JOIN moved ON moved.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
JOIN steps USING (cat_id)
WHERE sep_arcsec <= 1
QUALIFY row_number() OVER (PARTITION BY file_id, cat_name ORDER BY sep_arcsec, cat_id) = 1
