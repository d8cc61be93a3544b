WITH RECURSIVE points AS {{placed_release}},
links AS MATERIALIZED (
    SELECT a.designation AS a, b.designation AS b, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )))) AS sep
    FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.009 AND a.lat + 0.009
    WHERE sep <= 30
), cores AS (
    SELECT a FROM links GROUP BY a HAVING count(*) >= 5
), to_cores AS MATERIALIZED (
    SELECT * FROM links WHERE b IN (FROM cores)
), reached AS (
    SELECT a, a AS b FROM cores
    UNION SELECT reached.a, to_cores.b FROM reached JOIN to_cores ON to_cores.a = reached.b AND to_cores.b > reached.a
), members AS (
    SELECT designation, role, min(reached.a) AS cluster_name
    FROM (
        SELECT a AS designation, IF(a IN (FROM cores), 'core', 'border') AS role, first(b ORDER BY sep, b) AS core
        FROM to_cores
        GROUP BY a
    ) JOIN reached ON reached.b = core
    GROUP BY designation, role
)
SELECT designation, coalesce(role, 'field') AS role, cluster_name,
    nullif(count(cluster_name) OVER (PARTITION BY cluster_name), 0) AS cluster_size
FROM points LEFT JOIN members USING (designation)
