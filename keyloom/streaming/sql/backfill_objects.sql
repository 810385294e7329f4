-- Every object with the corpus of its id folder, if it lies in one.
SELECT object_key,
    CASE WHEN regexp_full_match(object_key, '(?s)[^/]+/documents/id=\w+/.+')
        THEN split_part(object_key, '/', 1) || '-' || split_part(object_key, '/', 3)[4:]
    END AS corpus,
    text
FROM text_objects
