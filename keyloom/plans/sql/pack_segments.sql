-- Contexts packed one by one into segments of up to 256 words.
WITH RECURSIVE sized AS (
    SELECT *, len(regexp_extract_all(context, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS words FROM split_contexts
), packed AS (
    SELECT object_key, context_no, context, 1 AS segment_no, words AS filled FROM sized WHERE context_no = 1
    UNION ALL
    SELECT s.object_key, s.context_no, s.context, segment_no + (filled + words > 256)::INTEGER,
        if(filled + words > 256, words, filled + words)
    FROM packed p JOIN sized s ON s.object_key = p.object_key AND s.context_no = p.context_no + 1
)
SELECT object_key, segment_no, string_agg(context || '. ', '' ORDER BY context_no) AS segment,
    max(filled)::INTEGER AS word_count
FROM packed
GROUP BY ALL
