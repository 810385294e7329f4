-- The documents of each id folder in four parts.
SELECT corpus, 1 + (place > q)::INTEGER + (place > 2 * q)::INTEGER + (place > 3 * q)::INTEGER AS part_no,
    object_key, text
FROM (
    SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY object_key) AS place,
        count(*) OVER (PARTITION BY corpus) // 4 AS q
    FROM backfill_objects
    WHERE corpus IS NOT NULL AND text IS NOT NULL
)
