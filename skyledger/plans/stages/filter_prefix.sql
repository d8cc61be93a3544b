SELECT id, image, url
FROM subjects UNPIVOT (url FOR image IN (im_2massj, im_2massk))
WHERE regexp_matches(url, '^[\s\v]*http')
