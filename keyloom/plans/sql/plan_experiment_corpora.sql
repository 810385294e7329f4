-- The first thousand runs of each dataset, per document and per folder.
SELECT dataset, plan_mode,
    (row_number() OVER (PARTITION BY dataset, plan_mode ORDER BY source_prefix))::INTEGER AS run_no,
    corpus AS corpus_name, source_prefix
FROM (
    SELECT DISTINCT split_part(object_key, '/', 1) AS dataset, corpus, unnest(['document', 'folder']) AS plan_mode,
        unnest([object_key, regexp_replace(object_key, '[^/]*$', '')]) AS source_prefix
    FROM backfill_objects
    WHERE corpus IS NOT NULL
)
QUALIFY run_no <= 1000
