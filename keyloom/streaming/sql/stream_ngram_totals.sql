-- The stream ends where the batch job does.
SELECT * FROM reduce_ngram_partials
