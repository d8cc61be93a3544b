WITH fast AS (
    SELECT * FROM {{placed_entries}}
    WHERE cat_name = 'urat' AND isfinite(pmra) AND isfinite(pmde) AND isfinite(e_pm) AND e_pm > 0
        AND pmra * pmra + pmde * pmde >= 900
), pairs AS (
    SELECT a.cat_id AS cat_id_a, b.cat_id AS cat_id_b, 7200 * degrees(asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    )))) AS sep_arcsec, a.pmra - b.pmra AS x, a.pmde - b.pmde AS y, a.e_pm AS ea, b.e_pm AS eb
    FROM fast a JOIN fast b ON b.lat BETWEEN a.lat - 0.017 AND a.lat + 0.017
)
SELECT cat_id_a, cat_id_b, sep_arcsec, sqrt(x * x + y * y) AS pm_difference
FROM pairs
WHERE cat_id_a < cat_id_b AND sep_arcsec > 2 AND sep_arcsec <= 60 AND x * x + y * y <= 9 * (ea * ea + eb * eb)
