-- The lines of each run that no earlier line contains.
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tag, file_name ORDER BY score DESC, keyphrase) AS place
    FROM stored_keyphrases
    WHERE keyphrase IS NOT NULL AND isfinite(score)
)
SELECT tag, file_name, (row_number() OVER (PARTITION BY tag, file_name ORDER BY place))::INTEGER AS phrase_rank,
    keyphrase, score
FROM ordered own
ANTI JOIN ordered better ON better.tag = own.tag AND better.file_name = own.file_name
    AND better.place < own.place AND contains(better.keyphrase, own.keyphrase)
