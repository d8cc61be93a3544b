SELECT designation, w1mpro - w4mpro AS excess, sqrt(w1sigmpro * w1sigmpro + w4sigmpro * w4sigmpro) AS excess_error,
    ext_flg > 0 AS is_extended, (ceil(glat / 5) * 5 - 5)::INT AS band_low
FROM {{cuts_passed}}
WHERE list_bool_and(cuts[1:12])
