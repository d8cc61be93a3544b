WITH old AS (
    SELECT * FROM subjects WHERE ddid IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY ddid)
), new AS (
    SELECT * EXCLUDE (line_no) FROM {{loaded_subjects}} QUALIFY line_no = max(line_no) OVER (PARTITION BY ddid)
)
SELECT new.*, CASE
    WHEN old.id IS NULL THEN 'inserted'
    WHEN [old.wise_id, old.state, old.im_2massj, old.im_2massk]
        IS NOT DISTINCT FROM [new.wise_id, new.state, new.im_2massj, new.im_2massk] THEN 'unchanged'
    ELSE 'updated'
END AS action, old.id AS stored_id
FROM new LEFT JOIN old ON old.ddid = new.ddid
UNION ALL
SELECT ddid, wise_id, state, im_2massj, im_2massk, 'retained', id FROM old ANTI JOIN new USING (ddid)
