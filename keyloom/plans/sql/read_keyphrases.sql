-- All usable lines of each tag, by score.
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY score DESC, keyphrase))::INTEGER AS phrase_rank,
    keyphrase, score
FROM stored_keyphrases
WHERE keyphrase IS NOT NULL AND isfinite(score)
