SELECT designation, count(*) AS n_lines FROM {{project_sources}} GROUP BY designation HAVING count(*) > 1
