SELECT * FROM {{composite_report}}
