WITH sources AS {{placed_sources}},
pairs AS (
    SELECT id, other.designation AS neighbour, other.w4mpro AS neighbour_w4, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(other.lat - source.lat) / 2), 2)
        + cos(radians(source.lat)) * cos(radians(other.lat)) * pow(sin(radians(other.lon - source.lon) / 2), 2)
    )))) AS sep
    FROM sources source JOIN {{placed_release}} other ON other.lat BETWEEN source.lat - 0.009 AND source.lat + 0.009
    WHERE sep <= 30 AND other.designation <> source.designation
)
SELECT id, count(*) FILTER (sep <= 12) AS n_within_12, count(sep) AS n_within_30,
    first(neighbour ORDER BY sep, neighbour) AS nearest_designation, min(sep) AS nearest_arcsec,
    CASE WHEN w4mpro BETWEEN -30 AND 50 AND NOT isnan(w4mpro) THEN coalesce(
        sum(pow(10, 0.4 * (w4mpro - neighbour_w4)))
            FILTER (sep <= 12 AND neighbour_w4 BETWEEN -30 AND 50 AND NOT isnan(neighbour_w4)),
        0
    ) END AS w4_contamination
FROM sources LEFT JOIN pairs USING (id)
GROUP BY id, w4mpro
