-- All runs of up to ten words of a context, without URLs, counted per corpus.
WITH contexts AS (
    SELECT corpus, regexp_extract_all(
        regexp_replace(context, 'https?://[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'), '[^\t-\r\x1c-\x20\x{85}\p{Z}]+'
    ) AS words
    FROM manifest_from_objects JOIN split_contexts USING (object_key)
), starts AS (
    SELECT corpus, unnest([words[start:start + 9] FOR start IN generate_series(1, len(words))]) AS longest FROM contexts
)
SELECT corpus, n::INTEGER AS ngram_len, array_to_string(longest[:n], ' ') AS ngram, count(*) AS freq
FROM (SELECT *, generate_subscripts(longest, 1) AS n FROM starts)
GROUP BY ALL
