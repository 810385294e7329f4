-- Contributing n-grams without a frequency, and their missing or rarer words.
WITH contributing AS (
    SELECT *, regexp_extract_all(ngram, '[^\t-\r\x1c-\x20\x{85}\p{Z}]+') AS words
    FROM reduce_ngram_partials
    WHERE ngram_contrib IS NOT NULL
)
SELECT p.corpus_id, p.ngram_len, p.ngram, word_no, word,
    if(u.ngram_freq IS NULL, 'word_missing', 'word_rarer') AS problem, p.ngram_freq, u.ngram_freq AS word_freq
FROM (SELECT *, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word FROM contributing) p
LEFT JOIN reduce_ngram_partials u ON u.corpus_id = p.corpus_id AND u.ngram_len = 1 AND u.ngram = word
WHERE coalesce(u.ngram_freq, 0) < p.ngram_freq
UNION ALL
SELECT corpus_id, ngram_len, ngram, 0, NULL, 'no_frequency', NULL, NULL FROM contributing WHERE ngram_freq IS NULL
