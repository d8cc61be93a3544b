WITH banded AS (
    SELECT id, classified_as, n, share, (ceil(glat / 5) * 5 - 5)::INT AS band_low
    FROM {{source_label_shares}} JOIN sed USING (id)
    WHERE glat BETWEEN -90 AND 90
)
SELECT band_low, classified_as, sum(n)::BIGINT AS n_votes, count(*) AS n_sources, sum(share) / n_voted AS mean_share
FROM banded JOIN (SELECT band_low, count(DISTINCT id) AS n_voted FROM banded GROUP BY ALL) USING (band_low)
GROUP BY band_low, classified_as, n_voted
