SELECT id, designation, pmra, pmde, bmag, vmag, rmag, imag, gmag
FROM sed LEFT JOIN {{first_stored_matches}} ON file_id = id
