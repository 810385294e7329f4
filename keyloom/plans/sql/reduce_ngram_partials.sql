-- One total per corpus and n-gram.
SELECT corpus_id, ngram_len, ngram, ngram_freq, ngram_contrib FROM merge_ngram_partials
