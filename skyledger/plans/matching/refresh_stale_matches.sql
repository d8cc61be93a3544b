WITH stored AS (
    SELECT id, file_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM sed WHERE sed.id = urat.file_id) THEN 'orphan'
        WHEN id > min(id) OVER (PARTITION BY file_id) THEN 'duplicate'
    END AS fault
    FROM urat
)
SELECT id, stored.file_id, coalesce(fault, IF(cat_id IS NULL, 'lost', 'refreshed')) AS action, cat_id,
    pmra, pmde, e_pm, bmag, vmag, rmag, imag, gmag, e_bmag, e_vmag, e_rmag, e_imag, e_gmag
FROM stored
LEFT JOIN (SELECT * FROM {{stored_counterparts}} WHERE cat_name = 'urat') fresh
    ON fresh.file_id = IF(fault IS NULL, stored.file_id, NULL)
