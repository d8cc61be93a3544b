SELECT id, designation, IF(glat BETWEEN -90 AND 90, ceil(glat / 10) * 10 - 10, NULL)::INT AS band_low,
    row_number() OVER (PARTITION BY band_low ORDER BY sha256(designation), id)::INT AS draw_no,
    greatest(count(*) OVER (PARTITION BY band_low) / 25, 1) AS weight
FROM sed
QUALIFY draw_no <= 25
