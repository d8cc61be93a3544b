-- Every line of the classification export: its values, its first missing key and its first over-long value.
WITH documents AS (
    SELECT line_no, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM classification_lines
), flat AS (
    SELECT line_no, doc,
        CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN doc ->> '$._id."$oid"' END AS doc_id,
        doc ->> '$.subject_ids[0]."$oid"' AS ddid,
        doc ->> '$.user_name' AS user_name,
        CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(doc ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
        json_extract(doc, '$.annotations[*]') AS annotations
    FROM documents
)
SELECT * EXCLUDE (doc, annotations),
    [
        {'annotation_no': place::INT, 'classified_as': json_extract_string(annotations[place], '$.classified_as')}
        FOR place IN generate_series(1, len(annotations)) IF json_exists(annotations[place], '$.classified_as')
    ] AS labels,
    json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_json,
    CASE
        WHEN json_type(doc, '$.subject_ids[0]."$oid"') IS DISTINCT FROM 'VARCHAR' THEN 'subject_ids'
        WHEN json_type(doc, '$.annotations') IS DISTINCT FROM 'ARRAY'
            OR len([1 FOR item IN annotations IF json_type(item) IS DISTINCT FROM 'OBJECT']) > 0 THEN 'annotations'
    END AS missing,
    CASE
        WHEN length(ddid) > 24 THEN 'ddid'
        WHEN list_max([length(item.classified_as) FOR item IN labels]) > 20 THEN 'classified_as'
    END AS too_long
FROM flat
