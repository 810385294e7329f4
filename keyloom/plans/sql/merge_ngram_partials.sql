-- The totals of all usable partial lines, and on which side of the cutoff these were written.
SELECT corpus_id, ngram_len, ngram, sum(freq)::BIGINT AS ngram_freq, sum(contrib::DOUBLE) AS ngram_contrib,
    CASE WHEN min(epoch(written_at)) >= 1743465600 THEN 'inserted'
        WHEN max(epoch(written_at)) >= 1743465600 THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT * FROM freq_partials WHERE freq > 0
    UNION ALL BY NAME
    SELECT * FROM contrib_partials WHERE contrib > 0 AND isfinite(contrib)
)
WHERE ngram IS NOT NULL AND ngram_len >= 1
GROUP BY corpus_id, ngram_len, ngram
