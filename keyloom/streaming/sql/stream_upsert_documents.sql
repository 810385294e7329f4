-- The latest delivery of each document.
SELECT doc_id, feed, text, timestamp_ms, language_code, country_code, file_id
FROM source_texts
QUALIFY 1 = row_number() OVER (
    PARTITION BY doc_id
    ORDER BY arrived_at DESC, file_id DESC, feed DESC, text DESC NULLS LAST, timestamp_ms DESC NULLS LAST,
        language_code DESC NULLS LAST, country_code DESC NULLS LAST
)
