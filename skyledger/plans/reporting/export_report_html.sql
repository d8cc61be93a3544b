WITH escaped AS (
    SELECT designation, [
        replace(replace(replace(replace(coalesce(text, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
        FOR text IN [classification, state, "2mass_imagj", "2mass_image_k"]
    ] AS texts
    FROM {{composite_report}}
), shown AS (
    SELECT designation, [
        regexp_replace(
            text, '(?s)^[\s\v]*(http.*?)[\s\v]*$', '<a href="\1" target="_blank"><img width="100" src="\1"></a>'
        ) FOR text IN texts
    ] AS cells
    FROM escaped
)
SELECT designation, row_number() OVER (ORDER BY designation) AS row_no,
    cells[1] AS classification_cell, cells[2] AS state_cell, cells[3] AS im_2massj_cell, cells[4] AS im_2massk_cell
FROM shown
