SELECT designation, sum(n)::BIGINT AS n_votes, count(*) AS n_labels,
    first(classified_as ORDER BY n DESC, classified_as) AS top_label, max(n) AS top_votes,
    coalesce(sum(share) FILTER (classified_as = 'good'), 0) AS good_share, sum(share * log2(1 / share)) AS entropy_bits
FROM {{source_label_shares}}
GROUP BY id, designation
