SELECT cut_no::INT AS cut_no,
    count(*) FILTER (cuts[cut_no]) AS n_pass,
    count(*) FILTER (list_bool_and(cuts[1:cut_no])) AS n_remaining,
    count(*) FILTER (NOT cuts[cut_no] AND list_sum(cuts::INT[]) = 12) AS n_only_failure
FROM generate_series(1, 13) numbers(cut_no) LEFT JOIN {{cuts_passed}} ON true
GROUP BY cut_no
