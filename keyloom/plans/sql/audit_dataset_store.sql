-- How many documents, gold phrases and keyphrases each name has.
SELECT tag, count(object_key) AS document_count, count(reference_no) AS reference_count,
    count(phrase_rank) AS keyphrase_count, least(document_count, reference_count, keyphrase_count) > 0 AS is_complete
FROM (
    SELECT corpus AS tag, object_key FROM manifest_from_objects
    UNION ALL BY NAME SELECT tag, reference_no FROM read_references
    UNION ALL BY NAME SELECT tag, phrase_rank FROM read_keyphrases
)
GROUP BY tag
