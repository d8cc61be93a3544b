SELECT * FROM {{pairs_in_ten_arcsec}} WHERE sep_arcsec <= 1
