SELECT id, ra, dec FROM sed ANTI JOIN urat ON file_id = sed.id
