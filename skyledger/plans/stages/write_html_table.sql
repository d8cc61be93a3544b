WITH total AS (SELECT count(*) AS n FROM subjects)
SELECT printf('page-%06d.html', skipped // 1000 + 1) AS page, least(n - skipped, 1000) AS n_rows
FROM total, range(0, greatest(n, 1), 1000) pages(skipped)
