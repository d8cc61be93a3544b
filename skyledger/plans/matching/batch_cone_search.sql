WITH requests AS (
    SELECT *, IF(ra = 360 OR abs(dec) = 90, 0, ra) AS lon, dec AS lat, (
        cat_name IS NOT NULL AND ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90
        AND isfinite(ra + dec + radius_arcsec) AND radius_arcsec >= 0
    ) IS TRUE AS is_valid
    FROM cone_requests
), pairs AS (
    SELECT request_id, cat_id, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(entry.lat - request.lat) / 2), 2)
        + cos(radians(request.lat)) * cos(radians(entry.lat)) * pow(sin(radians(entry.lon - request.lon) / 2), 2)
    )))) AS sep_arcsec
    FROM (SELECT * FROM requests WHERE is_valid) request JOIN {{placed_entries}} entry USING (cat_name)
    WHERE sep_arcsec <= radius_arcsec
)
SELECT request_id, is_valid, IF(is_valid, count(cat_id), NULL) AS n_entries,
    first(cat_id ORDER BY sep_arcsec, cat_id) AS nearest_cat_id, min(sep_arcsec) AS nearest_arcsec
FROM requests LEFT JOIN pairs USING (request_id)
GROUP BY request_id, is_valid
