"""Input table schemas."""

SCHEMAS = {
    "source_texts": "doc_id bigint, feed string, text string, timestamp_ms bigint, language_code string,"
    " country_code string, file_id bigint, arrived_at timestamp",
    "text_objects": "object_key string, text string, modified_at timestamp",
    "gold_objects": "object_key string, body string, modified_at timestamp",
    "stored_keyphrases": "tag string, file_name string, keyphrase string, score double, run_epoch bigint",
    "freq_partials": "corpus_id string, file_name string, ngram_len int, ngram string, freq int, written_at timestamp",
    "contrib_partials": "corpus_id string, file_name string, ngram_len int, ngram string, contrib float,"
    " written_at timestamp",
    "token_rows": "document_id string, dataset string, tokens array<string>, keyphrases array<string>",
    "article_rows": "row_no bigint, dataset string, title string, abstract string, full_text string,"
    " keywords array<string>",
    "dataset_files": "file_path string, file_bytes binary, modified_at timestamp",
    "corpus_requests": "corpus_id string, received_at timestamp, body string",
    "corpus_events": "event_id bigint, corpus_id string, kind string, event_time timestamp",
    "word_model": "word string, pos_tag string, embedding array<float>",
}
