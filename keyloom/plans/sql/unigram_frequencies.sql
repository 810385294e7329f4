-- Every word of every corpus.
SELECT corpus, ngram AS word, freq FROM ngram_window_counts WHERE ngram_len = 1
