-- The rows of sed with a valid position, as lon and lat, spelt so that equal positions have equal numbers.
SELECT *, IF(ra = 360 OR abs(dec) = 90, 0, ra)::DOUBLE AS lon, dec::DOUBLE AS lat
FROM sed
WHERE ra BETWEEN 0 AND 360 AND dec BETWEEN -90 AND 90 AND isfinite(ra + dec)
