-- Sources and entries up to ten arcseconds apart, by a join on declination and the haversine formula.
SELECT source.id AS file_id, cat_id, cat_name, 7200 * degrees(asin(least(1, sqrt(
    pow(sin(radians(entry.lat - source.lat) / 2), 2)
    + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
)))) AS sep_arcsec,
    row_number() OVER (PARTITION BY file_id, cat_name ORDER BY sep_arcsec, cat_id)::INT AS match_rank
FROM {{placed_sources}} source
JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.003 AND source.lat + 0.003
WHERE sep_arcsec <= 10
