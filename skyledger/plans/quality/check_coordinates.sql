WITH judged AS (
    SELECT id, ra::DOUBLE AS ra, dec::DOUBLE AS dec, glon::DOUBLE AS glon, glat::DOUBLE AS glat,
        (ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90) IS TRUE AS equatorial_ok,
        (glon BETWEEN 0 AND 360 AND glat BETWEEN -90 AND 90) IS TRUE AS galactic_ok,
        nullif(regexp_extract(designation, '^J([01]\d|2[0-3])[0-5]\d[0-5]\d\.\d\d[+-][0-8]\d[0-5]\d[0-5]\d\.\d$'), '') AS name
    FROM sed
), spelt AS (
    SELECT *,
        15 * (name[2:3]::DOUBLE + name[4:5]::DOUBLE / 60 + name[6:10]::DOUBLE / 3600) AS lon,
        IF(name[11] = '-', -1, 1) * (name[12:13]::DOUBLE + name[14:15]::DOUBLE / 60 + name[16:19]::DOUBLE / 3600) AS lat
    FROM judged
    WHERE equatorial_ok AND name IS NOT NULL
), converted AS (
    SELECT *, radians(ra - 192.85948) AS a, radians(dec) AS d, radians(27.12825) AS pole,
        122.93192 - degrees(atan2(cos(d) * sin(a), sin(d) * cos(pole) - cos(d) * sin(pole) * cos(a))) AS lon,
        degrees(asin(sin(d) * sin(pole) + cos(d) * cos(pole) * cos(a))) AS lat
    FROM judged
    WHERE equatorial_ok AND galactic_ok
)
SELECT id, 'bad_equatorial' AS problem, NULL::DOUBLE AS off_arcsec FROM judged WHERE NOT equatorial_ok
UNION ALL SELECT id, 'bad_galactic', NULL FROM judged WHERE NOT galactic_ok
UNION ALL SELECT id, 'bad_name', NULL FROM judged WHERE name IS NULL
UNION ALL SELECT id, 'name_mismatch', 7200 * degrees(asin(least(1, sqrt(
    pow(sin(radians(lat - dec) / 2), 2)
    + cos(radians(dec)) * cos(radians(lat)) * pow(sin(radians(lon - ra) / 2), 2)
)))) AS apart FROM spelt WHERE apart > 2
UNION ALL SELECT id, 'galactic_mismatch', 7200 * degrees(asin(least(1, sqrt(
    pow(sin(radians(lat - glat) / 2), 2)
    + cos(radians(glat)) * cos(radians(lat)) * pow(sin(radians(lon - glon) / 2), 2)
)))) AS apart FROM converted WHERE apart > 1
