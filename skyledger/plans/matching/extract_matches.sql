-- Each source's nearest line of the fixed-width extracts, without the ids of the matches.
WITH entries AS (
    SELECT file_name, line_no,
        first(cell_number ORDER BY column_no) FILTER (column_name = 'ra') AS lon,
        first(cell_number ORDER BY column_no) FILTER (column_name = 'dec') AS lat,
        round(first(cell_number ORDER BY column_no) FILTER (column_name = 'w4mpro'), 7) AS w4mpro,
        round(first(cell_number ORDER BY column_no) FILTER (column_name = 'w4sigmpro'), 7) AS w4sigmpro,
        round(first(cell_number ORDER BY column_no) FILTER (column_name = 'w4nm'), 7) AS w4nm,
        first(cell ORDER BY column_no) FILTER (column_name = 'remark') AS remark
    FROM {{read_fixed_width_tables}}
    WHERE starts_with(file_name, 'extract_')
    GROUP BY file_name, line_no
    HAVING lon BETWEEN 0 AND 360 AND lat BETWEEN -90 AND 90
), pairs AS (
    SELECT source.id AS file_id, entry.*, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - source.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM {{placed_sources}} source JOIN entries entry ON entry.lat BETWEEN source.lat - 0.0003 AND source.lat + 0.0003
)
SELECT * EXCLUDE (lon, lat, sep_arcsec) FROM pairs
WHERE sep_arcsec <= 1
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sep_arcsec, file_name, line_no) = 1
