SELECT * FROM {{composite_report}} ORDER BY designation
