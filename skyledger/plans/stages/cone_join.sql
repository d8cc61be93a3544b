SELECT * EXCLUDE (match_rank) FROM {{cone_pairs}}
