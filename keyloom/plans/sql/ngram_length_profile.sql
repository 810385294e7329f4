-- The totals summed up per corpus and length.
SELECT corpus_id, ngram_len, count(ngram_freq) AS counted_ngrams, coalesce(sum(ngram_freq), 0)::BIGINT AS occurrences,
    count(ngram_contrib) AS contributing_ngrams
FROM reduce_ngram_partials
GROUP BY ALL
