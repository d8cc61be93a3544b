SELECT floor((w1mpro - w2mpro) * 8)::INT AS x_bin, floor((w3mpro - w4mpro) * 4)::INT AS y_bin,
    count(*) AS n_sources, count(*) FILTER (ext_flg > 0) AS n_extended, median(w1mpro) AS median_w1
FROM survey
WHERE w1mpro BETWEEN -30 AND 50 AND w2mpro BETWEEN -30 AND 50
    AND w3mpro BETWEEN -30 AND 50 AND w4mpro BETWEEN -30 AND 50
    AND NOT isnan(w1mpro + w2mpro + w3mpro + w4mpro)
GROUP BY ALL
