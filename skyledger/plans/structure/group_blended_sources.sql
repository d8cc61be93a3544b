WITH RECURSIVE points AS {{placed_release}},
links AS MATERIALIZED (
    SELECT a.designation AS a, b.designation AS b, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )))) AS sep
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE sep <= 6
), reached AS (
    SELECT a, b FROM links
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS designation, min(b) AS group_name, count(*) AS group_size FROM reached GROUP BY a
