-- Every line of the subject export: its values, its first missing key and its first over-long value.
WITH documents AS (
    SELECT line_no, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM subject_lines
), flat AS (
    SELECT line_no, doc,
        doc ->> '$._id."$oid"' AS ddid,
        doc ->> '$.metadata.wise_id' AS wise_id,
        doc ->> '$.state' AS state,
        doc ->> '$.location.2massj' AS im_2massj,
        doc ->> '$.location.2massk' AS im_2massk,
        CASE WHEN regexp_full_match(doc ->> '$.updated_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(doc ->> '$.updated_at', '%Y-%m-%dT%H:%M:%SZ') END AS updated_at
    FROM documents
)
SELECT * EXCLUDE (doc),
    json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_json,
    CASE
        WHEN json_type(doc, '$._id."$oid"') IS DISTINCT FROM 'VARCHAR' THEN '_id'
        WHEN NOT json_exists(doc, '$.state') THEN 'state'
        WHEN json_type(doc, '$.metadata') IS DISTINCT FROM 'OBJECT' THEN 'metadata'
        WHEN json_type(doc, '$.location') IS DISTINCT FROM 'OBJECT' THEN 'location'
    END AS missing,
    CASE
        WHEN length(ddid) > 24 THEN 'ddid'
        WHEN length(wise_id) > 20 THEN 'wise_id'
        WHEN length(state) > 20 THEN 'state'
        WHEN length(im_2massj) > 100 THEN 'im_2massj'
        WHEN length(im_2massk) > 100 THEN 'im_2massk'
    END AS too_long
FROM flat
