SELECT file_id, cat_name,
    plx, pmde, pmra, e_pmra, e_pmde, hpmag, e_hpmag, e_pm, bmag, vmag, rmag, imag, gmag, e_bmag, e_vmag, e_rmag,
    e_imag, e_gmag, fuv, nuv, e_fuv, e_nuv, btmag, vtmag, e_btmag, e_vtmag, r, rerr, i, ierr, ha, haerr
FROM {{stored_counterparts}}
