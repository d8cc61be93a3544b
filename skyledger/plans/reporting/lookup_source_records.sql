WITH found AS (
    SELECT DISTINCT 'name' AS key_kind, designation AS key_value, id AS source_id, sed.designation
    FROM {{names_on_lists}} LEFT JOIN sed USING (designation)
    WHERE starts_with(file_name, 'watch_')
    UNION SELECT 'id', file_id::VARCHAR, sed.id, designation
    FROM urat LEFT JOIN sed ON sed.id = file_id
    WHERE file_id IS NOT NULL
), records AS (
    SELECT 'sed' AS table_name, id AS row_id, id AS source_id FROM sed
    UNION SELECT 'urat', id, file_id FROM urat
    UNION SELECT 'subjects', subjects.id, sed.id FROM sed JOIN subjects ON wise_id = designation
    UNION SELECT 'classifications', classifications.id, sed.id
    FROM sed JOIN subjects ON wise_id = designation JOIN classifications USING (ddid)
)
SELECT key_kind, key_value, table_name, row_id, source_id FROM found LEFT JOIN records USING (source_id)
