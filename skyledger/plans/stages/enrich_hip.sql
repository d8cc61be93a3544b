SELECT file_id, cat_id,
    plx, pmde, pmra, e_pmra, e_pmde, hpmag, e_hpmag
FROM {{stored_counterparts}}
WHERE cat_name = 'hip'
