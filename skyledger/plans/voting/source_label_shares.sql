SELECT id, designation, classified_as, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY id) AS share
FROM {{votes_on_sources}}
GROUP BY id, designation, classified_as
