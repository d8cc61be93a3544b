SELECT id,
    regexp_replace(
        replace(replace(replace(replace(coalesce(COLUMNS('^im_'), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'),
        '(?s)^[\s\v]*(http.*?)[\s\v]*$',
        '<a href="\1" target="_blank"><img width="100" src="\1"></a>'
    )
FROM subjects
