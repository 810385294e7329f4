-- The distinct phrases of each tag's newest run.
SELECT tag, keyphrase, max(score) AS score, run_epoch, file_name
FROM stored_keyphrases
WHERE keyphrase IS NOT NULL AND isfinite(score)
GROUP BY tag, keyphrase, run_epoch, file_name
QUALIFY rank() OVER (PARTITION BY tag ORDER BY run_epoch DESC, file_name DESC) = 1
