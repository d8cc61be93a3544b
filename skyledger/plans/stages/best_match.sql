SELECT file_id, cat_name, cat_id, sep_arcsec FROM {{cone_pairs}} WHERE match_rank = 1
