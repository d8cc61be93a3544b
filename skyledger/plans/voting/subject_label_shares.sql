SELECT ddid, classified_as, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY ddid) AS share
FROM classifications
WHERE ddid IS NOT NULL AND classified_as IS NOT NULL
GROUP BY ddid, classified_as
