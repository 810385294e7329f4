-- The phrases of each id folder's readable gold objects, in order.
WITH objects AS (
    SELECT split_part(object_key, '/', 1) || '-' || split_part(object_key, '/', 3)[4:] AS tag, object_key,
        json_extract(if(json_valid(body), body, NULL), '$.keyphrases') AS phrases
    FROM gold_objects
    WHERE regexp_full_match(object_key, '(?s)[^/]+/keyphrases/id=\w+/.+')
), lists AS (
    SELECT tag, object_key, json_extract_string(phrases, '$[*]') AS texts
    FROM objects
    WHERE json_type(phrases) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(phrases, '$[*]'))
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY object_key, place))::INTEGER AS reference_no, gold_phrase
FROM (SELECT *, unnest(texts) AS gold_phrase, generate_subscripts(texts, 1) AS place FROM lists)
WHERE gold_phrase <> ''
