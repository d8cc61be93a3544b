SELECT designation, ext_flg FROM survey WHERE ext_flg > 0
