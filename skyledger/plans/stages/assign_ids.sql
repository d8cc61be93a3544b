SELECT (SELECT coalesce(max(id), 0) FROM sed) + row_number() OVER (ORDER BY designation) AS id, designation
FROM survey ANTI JOIN sed USING (designation)
