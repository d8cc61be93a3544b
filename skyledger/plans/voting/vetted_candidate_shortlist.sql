WITH qualified AS (
    SELECT *, (ceil(glat / 10) * 10 - 10)::INT AS band_low,
        (w1mpro - w4mpro) / nullif(sqrt(w1sigmpro * w1sigmpro + w4sigmpro * w4sigmpro), 0) AS significance
    FROM sed JOIN (
        SELECT id, count(*) AS n_votes, count(*) FILTER (classified_as = 'good') AS n_good
        FROM {{votes_on_sources}}
        GROUP BY id
    ) USING (id)
    WHERE glat BETWEEN -90 AND 90 AND n_votes >= 5 AND 2 * n_good > n_votes AND significance > 5
        AND isfinite(w1mpro) AND isfinite(w4mpro) AND isfinite(w1sigmpro) AND isfinite(w4sigmpro)
        AND designation NOT IN {{names_to_remove}}
)
SELECT band_low, row_number() OVER (PARTITION BY band_low ORDER BY significance DESC, designation)::INT AS band_rank,
    designation, significance, n_votes, n_good, vmag
FROM qualified LEFT JOIN {{first_stored_matches}} ON file_id = id
QUALIFY band_rank <= 20
