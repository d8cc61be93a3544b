SELECT file_id, cat_id,
    btmag, vtmag, e_btmag, e_vtmag
FROM {{stored_counterparts}}
WHERE cat_name = 'hip_main'
