SELECT child_key, key_value, count(*) AS n_rows, min(id) AS first_id
FROM (
    SELECT 'urat.file_id' AS child_key, file_id::VARCHAR AS key_value, id FROM urat ANTI JOIN sed ON sed.id = file_id
    UNION ALL SELECT 'subjects.wise_id', wise_id, id FROM subjects ANTI JOIN sed ON designation = wise_id
    UNION ALL SELECT 'classifications.ddid', ddid, id FROM classifications ANTI JOIN subjects USING (ddid)
)
WHERE key_value IS NOT NULL
GROUP BY child_key, key_value
