-- The overlap of each run's phrases with those of the run before.
WITH runs AS (
    SELECT tag, file_name, max(run_epoch) AS made, list(DISTINCT keyphrase) AS phrases
    FROM stored_keyphrases
    WHERE keyphrase IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(file_name) OVER in_time AS previous_file, lag(phrases) OVER in_time AS earlier
    FROM runs
    WINDOW in_time AS (PARTITION BY tag ORDER BY made, file_name)
)
SELECT tag, file_name, previous_file, len(list_intersect(phrases, earlier)) AS kept, len(phrases) - kept AS added,
    len(earlier) - kept AS dropped, kept / (kept + added + dropped) AS overlap
FROM steps
WHERE previous_file IS NOT NULL
