SELECT file_id, cat_id,
    fuv, nuv, e_fuv, e_nuv
FROM {{stored_counterparts}}
WHERE cat_name = 'ais'
