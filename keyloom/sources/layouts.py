"""Schemas and storage layouts of all output tables."""

from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import Layout

_CORPUS_KEY = ("corpus_id",)
_PART_KEY = ("corpus_id", "part")
_LENGTH_PARTITION_COLUMNS = ("ngram_len",)
_NGRAM_SCHEMA = "corpus_id string, ngram_len int, ngram string"
_NGRAM_KEY = ("corpus_id", "ngram_len", "ngram")
_BY_CORPUS_AND_LENGTH = {
    "key": _CORPUS_KEY,
    "partition_by": _LENGTH_PARTITION_COLUMNS,
    "sort_by": "corpus_id",
}

# Corpus build stages. Rebuilding a corpus replaces its rows.
MANIFEST = Layout(
    "manifest",
    "corpus_id string, part bigint, position bigint, object_key string, doc_id bigint, text string",
    "json",
    key=_CORPUS_KEY,
    lookup_by=_CORPUS_KEY,
)
PARTIAL_FREQUENCIES = Layout(
    "partial_frequencies",
    f"{_NGRAM_SCHEMA}, part bigint, freq bigint",
    "json",
    key=_PART_KEY,
    partition_by=_LENGTH_PARTITION_COLUMNS,
)
PARTIAL_CONTRIBUTIONS = Layout(
    "partial_contributions",
    f"{_NGRAM_SCHEMA}, part bigint, contrib double",
    "json",
    key=_PART_KEY,
    partition_by=_LENGTH_PARTITION_COLUMNS,
)
# Each n-gram's contribution is denormalized into the frequency table to avoid a join during scoring.
FREQUENCIES = Layout(
    "frequencies",
    f"{_NGRAM_SCHEMA}, ngram_freq bigint, ngram_contrib double",
    **_BY_CORPUS_AND_LENGTH,
)
# The same table as written by a build, with word sums precomputed for small corpora to avoid a shuffle during scoring.
SUMMED_FREQUENCIES = Layout(
    FREQUENCIES.name,
    f"{FREQUENCIES.schema}, log_word_freq double",
    **_BY_CORPUS_AND_LENGTH,
)
CONTRIBUTIONS = Layout(
    "contributions", f"{_NGRAM_SCHEMA}, ngram_contrib double", **_BY_CORPUS_AND_LENGTH
)
SCORES = Layout(
    "scores",
    f"{_NGRAM_SCHEMA}, ngram_freq bigint, score double",
    **_BY_CORPUS_AND_LENGTH,
)
BUILD_ERRORS = Layout("build_errors", "corpus_id string, error string", "json")
SCORE_LINES = Layout(
    "score_lines",
    SCORES.schema,
    "json",
    key=_CORPUS_KEY,
    partition_by=_LENGTH_PARTITION_COLUMNS,
)
MOST_FREQUENT = Layout(
    "most_frequent",
    "corpus_id string, ngram_len int, freq_rank int, ngram string, ngram_freq bigint",
    "json",
    key=_CORPUS_KEY,
    partition_by=_LENGTH_PARTITION_COLUMNS,
)
TOP_PHRASES = Layout(
    "top_phrases",
    "corpus_id string, phrase_rank int, ngram string, score double",
    "json",
    _CORPUS_KEY,
)
PHRASE_TREES = Layout(
    "phrase_trees",
    "corpus_id string, phrase_rank int, ngram string, parent_rank int, merge_distance double, branch_size int,"
    " preferred_term string",
    key=_CORPUS_KEY,
    lookup_by=_CORPUS_KEY,
    sort_by="corpus_id",
)

# Keyphrase tables: per built corpus (corpora may share a tag), full run history, and latest run per tag.
_KEYPHRASE_SCHEMA = (
    "tag string, phrase_rank int, keyphrase string, score double, run_epoch bigint"
)
KEYPHRASES = Layout(
    "keyphrases",
    f"corpus_id string, {_KEYPHRASE_SCHEMA}",
    "json",
    key=_CORPUS_KEY,
    lookup_by=("tag",),
)
KEYPHRASE_RUNS = Layout("keyphrase_runs", _KEYPHRASE_SCHEMA, "json", lookup_by=("tag",))
# A copy of the built corpora's keyphrases, partitioned by tag.
TAG_FOLDERS = Layout(
    "tag_folders",
    f"{KEYPHRASES.schema}, full_tag string",
    "json",
    _CORPUS_KEY,
    partition_by=("tag",),
    file_per_key=True,
)
KEYPHRASE_INDEX = Layout(
    "keyphrase_index",
    "tag string, phrase_rank int, keyphrase string, object_key string, occurrences bigint, mentions bigint,"
    " first_context_no int",
    key=("tag",),
    lookup_by=("tag", "keyphrase"),
)
LATEST_KEYPHRASES = Layout(
    "latest_keyphrases",
    "tag string, keyphrase string, score double, run_epoch bigint, file_name string",
    key=("tag",),
)

# Corpus registry. Removed entries are soft-deleted with state REMOVED. For a corpus built into the same folder,
# ``recipe`` identifies the job, config and model, and ``build`` records the outcome, end time and any failure reason.
BUILD_RECORD_TYPE = "struct<outcome: string, ended_at: timestamp, reason: string>"
REGISTRY = Layout(
    "registry",
    f"corpus_id string, corpus_name string, state string, changed_at timestamp, recipe string, build {BUILD_RECORD_TYPE}",
    key=_CORPUS_KEY,
)
CONFIGS = Layout(
    "configs",
    "corpus_id string, corpus_name string, tag string, source_prefix string, source_table string,"
    " language_code string, country_code string, start_ms bigint, end_ms bigint, metric string, top_k int,"
    " distance_threshold double, max_length int, pos_pattern string",
    "json",
    key=_CORPUS_KEY,
)
FAILURES = Layout(
    "failures", "corpus_id string, state string, reason string", "json", key=_CORPUS_KEY
)
RETRY_LIST = Layout(
    "retry_list",
    "corpus_name string, corpus_id string, source_prefix string, source_table string, attempts bigint,"
    " failures bigint, needs_delete boolean",
    replaced_whole=True,
)
RETRY_REQUESTS = Layout(
    "retry_requests", "corpus_name string, body string", "json", replaced_whole=True
)
PLANNED_REQUESTS = Layout(
    "planned_requests",
    "dataset string, plan_mode string, run_no int, body string",
    "json",
    ("dataset", "plan_mode"),
)

# Labelled datasets.
_DOCUMENT_KEY = ("dataset", "document_id")
DOCUMENTS = Layout(
    "documents",
    "dataset string, document_id string, text string",
    "json",
    key=_DOCUMENT_KEY,
    lookup_by=_DOCUMENT_KEY,
)
GOLD = Layout(
    "gold",
    "dataset string, document_id string, keyphrases array<string>",
    "json",
    key=_DOCUMENT_KEY,
    lookup_by=_DOCUMENT_KEY,
)
TOPIC_DOCUMENTS = Layout(
    "topic_documents",
    "topic_id string, document_name string, text string",
    "json",
    key=("topic_id", "document_name"),
    lookup_by=("topic_id",),
)
DOCUMENT_RECORDS = Layout(
    "document_records",
    "document_id string, text string, timestamp_ms bigint, language_code string, country_code string",
    "json",
    key=("document_id",),
)

# Evaluation metrics. ``variant`` distinguishes records for the same dataset, e.g. at different thresholds.
METRICS = Layout(
    "metrics",
    "dataset string, variant string, settings map<string, string>, run_epoch bigint, corpora bigint, tp bigint,"
    " fp bigint, fn bigint, precision double, recall double, f1 double, f2 double",
    "json",
    key=("dataset", "variant"),
)
EXPERIMENT_METRICS = Layout(
    "experiment_metrics", f"{METRICS.schema}, rouge_l double", "json", key=METRICS.key
)

# Incrementally updated tables.
_BY_CORPUS = {"lookup_by": _CORPUS_KEY, "sort_by": "corpus_id"}
TOTALS = Layout("totals", FREQUENCIES.schema, key=_NGRAM_KEY, **_BY_CORPUS)
FEED_TOTALS = Layout("feed_totals", FREQUENCIES.schema, key=_NGRAM_KEY, **_BY_CORPUS)
MERGED_TOTALS = Layout(
    "merged_totals",
    f"{TOTALS.schema}, merge_action string, increment string",
    key=_NGRAM_KEY,
    **_BY_CORPUS,
)
# Lineage of the merged totals: the deliveries each increment applied (change 1) or retracted (change -1), the amounts
# each delivery added, and which of their records each source file contains.
_DELIVERY_SCHEMA = "file bigint, delivery bigint, added_by string"
MERGED_FILES = Layout(
    "merged_files",
    f"corpus_id string, {_DELIVERY_SCHEMA}, change int, increment string",
)
MERGED_LEDGER = Layout(
    "merged_ledger", f"{TOTALS.schema}, {_DELIVERY_SCHEMA}", **_BY_CORPUS
)
PARTIAL_SOURCES = Layout(
    "partial_sources",
    "source bigint, stored_at timestamp, corpus_id string, file bigint, written_at timestamp, lines bigint,"
    " checksum bigint",
)
STREAMED_MANIFEST = Layout(
    "streamed_manifest",
    "corpus_id string, file_id bigint, doc_id bigint, text string",
    sort_by="file_id",
)
STREAMED_PARTIALS = Layout(
    "streamed_partials",
    f"{_NGRAM_SCHEMA}, part bigint, freq bigint, contrib double",
    key=_PART_KEY,
    **_BY_CORPUS,
)
WORD_FREQUENCIES = Layout(
    "word_frequencies", "feed string, word string, freq bigint", key=("feed", "word")
)
_DAY = "language_code string, epoch_day bigint"
_DAY_KEY = ("language_code", "epoch_day")
DAILY_COUNTS = Layout(
    "daily_counts",
    f"{_DAY}, ngram string, occurrences bigint",
    key=(*_DAY_KEY, "ngram"),
    lookup_by=_DAY_KEY,
    sort_by="epoch_day",
)
DAILY_LISTS = Layout(
    "daily_lists",
    f"{_DAY}, freq_rank int, ngram string, occurrences bigint",
    key=_DAY_KEY,
)
CURRENT_DOCUMENTS = Layout(
    "current_documents",
    SCHEMAS["source_texts"],
    key=("doc_id",),
    lookup_by=("doc_id",),
    sort_by="doc_id",
)
_OBJECT_KEY = ("object_key",)
INGESTED_OBJECTS = Layout(
    "ingested_objects", "object_key string, corpus string, text string"
)
INGEST_EVENTS = Layout(
    "ingest_events",
    "object_key string, event string, run_epoch bigint",
    "json",
    lookup_by=_OBJECT_KEY,
)
OBJECT_KEYPHRASES = Layout(
    "object_keyphrases",
    "object_key string, state string, reason string, keyphrases array<string>, scores array<double>, run_epoch bigint",
    lookup_by=_OBJECT_KEY,
)
OBJECT_DIGESTS = Layout(
    "object_digests",
    "corpus_id string, object_key string, digest binary",
    key=_CORPUS_KEY,
)
REFRESHES = Layout(
    "refreshes",
    "corpus_id string, action string, added bigint, removed bigint, overwritten bigint, old_keyphrases array<string>",
)
REPLAYED_FILES = Layout(
    "replayed_files",
    "file_path string, size_bytes bigint, kind string, ingested boolean, texts array<string>, keyphrases array<string>",
    lookup_by=("file_path",),
)
UNREADABLE_FILES = Layout(
    "quarantine/replayed_files", f"{SCHEMAS['dataset_files']}, reason string", "json"
)
# The latest source file for each of a topic's texts and gold lists.
TOPIC_VERSIONS = Layout(
    "topic_versions",
    "record string, version struct<modified_at: timestamp, file_path: string>",
    key=("record",),
    lookup_by=("record",),
)
EVENT_LOG = Layout("event_log", SCHEMAS["corpus_events"], **_BY_CORPUS)

# Trained models.
TAGGER_ENDINGS = Layout(
    "tagger_endings",
    "ending string, predicted_tag string, support bigint",
    replaced_whole=True,
)
WORD_VECTORS = Layout(
    "word_vectors",
    "word string, freq bigint, embedding array<float>",
    replaced_whole=True,
)
WORD_MODEL = Layout("word_model", SCHEMAS["word_model"], replaced_whole=True)
RERANKER_REPORTS = Layout(
    "reranker_reports",
    "model_path string, examples bigint, score_auc double, probability_auc double, run_epoch bigint",
    "json",
)


def quarantine_layout(name: str, schema: str | None = None) -> Layout:
    """Return the layout of the quarantine table for input rows rejected by the latest run, each with a ``reason``."""
    return Layout(
        f"quarantine/{name}",
        f"{schema or SCHEMAS[name]}, reason string",
        "json",
        replaced_whole=True,
    )
