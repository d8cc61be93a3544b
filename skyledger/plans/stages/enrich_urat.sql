SELECT file_id, cat_id,
    pmra, pmde, e_pm, bmag, vmag, rmag, imag, gmag, e_bmag, e_vmag, e_rmag, e_imag, e_gmag
FROM {{stored_counterparts}}
WHERE cat_name = 'urat'
