WITH names AS (
    SELECT wise_id, count(*) AS n_rows,
        nullif(regexp_extract(wise_id, '^[\s\v]*([Jj]([01]\d|2[0-3])[0-5]\d[0-5]\d\.\d\d[+-][0-8]\d[0-5]\d[0-5]\d\.\d)[\s\v]*$', 1), '') AS name
    FROM subjects
    WHERE wise_id IS NOT NULL AND wise_id NOT IN (SELECT designation FROM sed)
    GROUP BY wise_id
), spelt AS (
    SELECT wise_id,
        15 * (name[2:3]::DOUBLE + name[4:5]::DOUBLE / 60 + name[6:10]::DOUBLE / 3600) AS lon,
        IF(name[11] = '-', -1, 1) * (name[12:13]::DOUBLE + name[14:15]::DOUBLE / 60 + name[16:19]::DOUBLE / 3600) AS lat
    FROM names
), pairs AS (
    SELECT wise_id, id, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(source.lat - spelt.lat) / 2), 2)
        + cos(radians(spelt.lat)) * cos(radians(source.lat)) * pow(sin(radians(source.lon - spelt.lon) / 2), 2)
    )))) AS sep
    FROM spelt JOIN {{placed_sources}} source ON source.lat BETWEEN spelt.lat - 0.002 AND spelt.lat + 0.002
    WHERE sep <= 5
)
SELECT wise_id, n_rows,
    CASE WHEN name IS NULL THEN 'unreadable' WHEN count(id) = 0 THEN 'not_found' ELSE 'recovered' END AS outcome,
    first(id ORDER BY sep, id) AS source_id, min(sep) AS sep_arcsec
FROM names LEFT JOIN pairs USING (wise_id)
GROUP BY wise_id, n_rows, name
