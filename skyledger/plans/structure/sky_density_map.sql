SELECT cell_deg, (floor(glon % 360 / cell_deg) * cell_deg)::INT AS lon_low,
    least(floor(glat / cell_deg) * cell_deg, 90 - cell_deg)::INT AS lat_low,
    count(*) AS n_sources, count(*) FILTER (ext_flg > 0) AS n_extended,
    n_sources / (cell_deg * (180 / pi()) * (sin(radians(lat_low + cell_deg)) - sin(radians(lat_low))))
        AS per_square_degree
FROM (SELECT *, unnest([1, 5, 30]) AS cell_deg FROM survey)
WHERE glon BETWEEN 0 AND 360 AND glat BETWEEN -90 AND 90
GROUP BY cell_deg, lon_low, lat_low
