SELECT designation, band_low, band_high, count(*) OVER (PARTITION BY band_low) AS rows_in_list
FROM {{cuts_passed}}
JOIN (
    VALUES (-60, -50), (-30, -25), (-25, -20), (-20, -15), (15, 20), (20, 25), (25, 30), (50, 60)
) bands(band_low, band_high) ON glat > band_low AND glat <= band_high
WHERE list_bool_and(cuts)
