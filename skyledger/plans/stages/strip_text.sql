SELECT id, regexp_replace(COLUMNS('^im_'), '^[\s\v]+|[\s\v]+$', '', 'g') FROM subjects
