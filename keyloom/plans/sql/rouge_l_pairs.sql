-- The longest common subsequence of each pair, as the longest chain of equal tokens that moves forward in both.
WITH RECURSIVE pairs AS (
    SELECT tag, phrase_rank, reference_no, regexp_extract_all(lower(keyphrase), '[a-z0-9]+') AS found,
        regexp_extract_all(lower(gold_phrase), '[a-z0-9]+') AS gold
    FROM read_keyphrases JOIN read_references USING (tag)
    QUALIFY phrase_rank <= max(reference_no) OVER (PARTITION BY tag)
), equal_tokens AS (
    SELECT tag, phrase_rank, reference_no, i, j
    FROM (SELECT *, generate_subscripts(gold, 1) AS j FROM (SELECT *, generate_subscripts(found, 1) AS i FROM pairs))
    WHERE found[i] = gold[j]
), chains AS (
    SELECT *, 1 AS links FROM equal_tokens
    UNION
    SELECT later.*, links + 1
    FROM chains JOIN equal_tokens later USING (tag, phrase_rank, reference_no)
    WHERE later.i > chains.i AND later.j > chains.j
)
SELECT tag, phrase_rank, reference_no, coalesce(max(links), 0) AS lcs, lcs / greatest(len(found), 1) AS precision,
    lcs / greatest(len(gold), 1) AS recall, 2 * lcs / greatest(len(found) + len(gold), 1) AS f_measure
FROM pairs LEFT JOIN chains USING (tag, phrase_rank, reference_no)
GROUP BY tag, phrase_rank, reference_no, found, gold
