-- The sources that a database holds once a delivery is applied to it.
SELECT * FROM sed WHERE id IN (SELECT id FROM {{remove_listed_sources}} WHERE outcome != 'removed')
UNION ALL SELECT * FROM {{append_new_sources}}
