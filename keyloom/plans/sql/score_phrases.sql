-- The score of every sound contributing n-gram.
WITH sound AS (
    SELECT * FROM reduce_ngram_partials ANTI JOIN check_ngram_integrity USING (corpus_id, ngram_len, ngram)
    WHERE ngram_contrib IS NOT NULL
), word_logs AS (
    SELECT p.corpus_id, p.ngram_len, p.ngram, sum(ln(u.ngram_freq)) AS logs
    FROM (SELECT *, unnest(regexp_extract_all(ngram, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+')) AS word FROM sound) p
    JOIN reduce_ngram_partials u ON u.corpus_id = p.corpus_id AND u.ngram_len = 1 AND u.ngram = word
    GROUP BY ALL
)
SELECT corpus_id, ngram_len, ngram, ngram_freq,
    round((ln(ngram_len) + 1) * ln(ngram_freq) - coalesce(logs, 0) / ngram_len + ln(ngram_contrib / ngram_freq), 9) + 0
        AS score,
    corpus_id NOT IN (SELECT corpus_id FROM check_ngram_integrity) AS corpus_ok
FROM sound LEFT JOIN word_logs USING (corpus_id, ngram_len, ngram)
