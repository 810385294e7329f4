"""Training for the POS tagger, word vectors and keyphrase reranker."""
