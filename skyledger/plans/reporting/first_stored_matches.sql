SELECT * EXCLUDE (id) FROM urat QUALIFY id = min(id) OVER (PARTITION BY file_id)
