-- Each entry's measurements as they are stored: seven decimals, and null for NaN.
WITH measured AS (SELECT * EXCLUDE (cat_name, raj2000, dej2000) FROM catalog_entries)
SELECT cat_id, coalesce(
    TRY_CAST(COLUMNS(* EXCLUDE (cat_id))::VARCHAR AS DECIMAL(18, 7))::DOUBLE,
    IF(isnan(COLUMNS(* EXCLUDE (cat_id))), NULL, COLUMNS(* EXCLUDE (cat_id)))
)
FROM measured
