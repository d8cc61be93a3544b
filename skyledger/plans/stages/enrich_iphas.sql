SELECT file_id, cat_id,
    r, rerr, i, ierr, ha, haerr
FROM {{stored_counterparts}}
WHERE cat_name = 'iphas'
