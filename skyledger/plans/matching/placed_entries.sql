-- The rows of catalog_entries with a valid position, as lon and lat, spelt so that equal positions have equal numbers.
SELECT *, IF(raj2000 = 360 OR abs(dej2000) = 90, 0, raj2000)::DOUBLE AS lon, dej2000::DOUBLE AS lat
FROM catalog_entries
WHERE raj2000 BETWEEN 0 AND 360 AND dej2000 BETWEEN -90 AND 90 AND isfinite(raj2000 + dej2000)
