WITH all_subjects AS (SELECT ddid, wise_id FROM subjects UNION ALL SELECT ddid, wise_id FROM {{loaded_subjects}}),
all_labels AS (
    SELECT ddid, classified_as FROM classifications UNION ALL SELECT ddid, classified_as FROM {{loaded_labels}}
), votes AS (
    SELECT wise_id FROM (SELECT DISTINCT * FROM all_subjects) JOIN all_labels USING (ddid) WHERE classified_as NOTNULL
), all_matches AS (SELECT file_id FROM urat UNION ALL SELECT file_id FROM {{added_matches}})
SELECT *,
    (SELECT count(*) FROM all_subjects WHERE wise_id = designation) AS n_subjects,
    (SELECT count(*) FROM votes WHERE wise_id = designation) AS n_votes,
    (SELECT count(*) FROM all_matches WHERE file_id = id) AS n_matches
FROM (FROM {{remove_listed_sources}} UNION ALL SELECT id, designation, 'added' FROM {{append_new_sources}})
