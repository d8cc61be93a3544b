SELECT id, designation, CASE
    WHEN designation NOT IN {{names_to_remove}} THEN 'kept'
    WHEN EXISTS (SELECT 1 FROM urat WHERE file_id = sed.id) THEN 'blocked'
    ELSE 'removed'
END AS outcome
FROM sed
