WITH pairs AS (
    SELECT id, cat_id, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM {{placed_sources}} source, {{placed_entries}} entry
    WHERE cat_name = 'hip'
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY sep_arcsec, cat_id)::INT AS neighbor_rank, cat_id, sep_arcsec
FROM pairs
QUALIFY neighbor_rank <= 3
