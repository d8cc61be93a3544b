SELECT designation, cat_name, cat_id, 7200 * degrees(asin(least(1, sqrt(
    pow(sin(radians(entry.lat - source.lat) / 2), 2)
    + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
)))) AS sep_arcsec
FROM {{placed_release}} source
JOIN {{placed_entries}} entry ON entry.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
WHERE sep_arcsec <= 1
QUALIFY row_number() OVER (PARTITION BY designation, cat_name ORDER BY sep_arcsec, cat_id) = 1
