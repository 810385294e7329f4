-- The source rows of the default time range, language and country.
SELECT feed, file_id, doc_id, text
FROM source_texts
WHERE timestamp_ms >= 1738368000000 AND timestamp_ms < 1751328000000
    AND language_code = 'en' AND country_code = '' AND text IS NOT NULL
