WITH votes AS (
    SELECT * FROM {{signed_looks}} QUALIFY line_no = min(line_no) OVER (PARTITION BY ddid, user_name)
), first_ten AS (
    SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY ddid ORDER BY line_no) <= 10
)
SELECT ddid, max(line_no) AS retired_line_no, (count(*) FILTER (classified_as = 'good'))::INT AS n_good,
    first(classified_as ORDER BY n DESC, classified_as) AS top_label
FROM (SELECT *, count(*) OVER (PARTITION BY ddid, classified_as) AS n FROM first_ten)
GROUP BY ddid
HAVING count(*) = 10
