-- The hundred best phrases of each corpus.
SELECT corpus_id, (row_number() OVER by_score)::INTEGER AS phrase_rank, ngram, score
FROM score_phrases
WINDOW by_score AS (PARTITION BY corpus_id ORDER BY score DESC, ngram, ngram_len)
QUALIFY phrase_rank <= 100
