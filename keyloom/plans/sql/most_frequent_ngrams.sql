-- The counted n-grams of each corpus and length, by frequency.
SELECT corpus_id, ngram_len,
    (row_number() OVER (PARTITION BY corpus_id, ngram_len ORDER BY ngram_freq DESC, ngram))::INTEGER AS freq_rank,
    ngram, ngram_freq
FROM reduce_ngram_partials
WHERE ngram_freq IS NOT NULL
QUALIFY freq_rank <= 1677721
