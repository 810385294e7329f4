"""Expected rows for every job with an exact result. Each public method is named after its job."""

import datetime
import json
import re
from collections import Counter, defaultdict, namedtuple
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import language, parsing, ranking
from tests.brute_force.language import length

CUTOFF = 1743465600
WIDE_PATTERN = (
    r"(DET)?((PROPN|NOUN)+|(PROPN|NOUN)*(ADJ|VERB)+(PROPN|NOUN)+"
    r"|(PROPN|NOUN|ADJ|VERB)+(CCONJ|ADP(DET)?)(PROPN|NOUN)+)\Z"
)
TRANSITIONS = {
    ("CREATING", "succeeded"): "READY",
    ("CREATING", "failed"): "FAILED",
    ("READY", "delete_requested"): "DELETED",
    ("FAILED", "delete_requested"): "DELETED",
    ("DELETED", "delete_done"): None,
}

Request = namedtuple(
    "Request",
    "id state name tag prefix table language country start end metric top_k threshold max_length pattern",
)
REQUEST_FIELDS = """
    CorpusName Tag SourcePrefix SourceTable LanguageCode CountryCode StartTimestamp EndTimestamp DistanceMetric TopK
    DistanceThreshold MaxLength PosPattern
""".split()


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def numbered(groups):
    """Return (key, 1-based position, value) rows, flattening tuples into separate columns."""

    def as_tuple(value):
        return value if isinstance(value, tuple) else (value,)

    return [
        (*as_tuple(key), n, *as_tuple(value))
        for key, values in groups.items()
        for n, value in enumerate(values, 1)
    ]


def split_into_quarters(documents):
    ordered = sorted(documents)
    size = len(documents) // 4
    return [
        ordered[:size],
        ordered[size : 2 * size],
        ordered[2 * size : 3 * size],
        ordered[3 * size :],
    ]


def object_parts(documents):
    return [[text for _, text in part] for part in split_into_quarters(documents)]


def row_parts(rows):
    files = grouped((row["file_id"], (row["doc_id"], row["text"])) for row in rows)
    return [[text for _, text in sorted(part)] for part in files.values()]


def dataset(name):
    return name.rpartition("-")[0]


class ExpectedResults:
    def __init__(self, data_dir):
        self._table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )

    @cached_property
    def _words(self):
        return language.WordList(self._table("word_model"))

    # Texts and phrases

    @cached_property
    def _objects(self):
        return [(row["object_key"], row["text"]) for row in self._table("text_objects")]

    @cached_property
    def _corpora(self):
        pairs = (
            (parsing.parse_folder_name(key), (key, text))
            for key, text in self._objects
            if text is not None
        )
        return grouped(pair for pair in pairs if pair[0])

    @cached_property
    def _documents(self):
        return [
            (corpus, text)
            for corpus, documents in self._corpora.items()
            for _, text in documents
        ]

    @cached_property
    def _phrases(self):
        return {row["keyphrase"] for row in self._table("stored_keyphrases")} - {None}

    def split_contexts(self):
        return numbered({key: language.contexts(text) for key, text in self._objects})

    def pack_segments(self):
        return numbered({key: language.segments(text) for key, text in self._objects})

    def _window_counts(self, max_len):
        return Counter(
            (corpus, ngram)
            for corpus, text in self._documents
            for ngram in language.windows(text, max_len)
        )

    def unigram_frequencies(self):
        return [(*key, count) for key, count in self._window_counts(1).items()]

    def ngram_window_counts(self):
        return [
            (corpus, length(ngram), ngram, n)
            for (corpus, ngram), n in self._window_counts(10).items()
        ]

    def check_wellformed_phrases(self):
        return [
            (phrase, language.is_balanced(phrase), language.is_wellformed(phrase))
            for phrase in self._phrases
        ]

    def tag_phrases(self):
        tagged = ((phrase, self._words.tags(phrase)) for phrase in self._phrases)
        return [
            (phrase, tags, bool(re.match(language.NOUN_PHRASE_PATTERN, tags)))
            for phrase, tags in tagged
        ]

    def embed_phrases(self):
        return [
            (
                phrase,
                len(self._words.known(phrase)),
                self._words.vector(phrase).tolist(),
            )
            for phrase in self._phrases
        ]

    def document_centroids(self):
        vectors_by_doc = grouped(
            (key, self._words.vector(segment))
            for key, _, segment, _ in self.pack_segments()
        )
        return [
            (key, len(vectors), np.mean(vectors, 0).tolist())
            for key, vectors in vectors_by_doc.items()
        ]

    def masked_mean_pool(self):
        for row in self._table("token_rows"):
            if row["tokens"] is not None:
                tokens = [token.lower() for token in row["tokens"] if token is not None]
                vectors = [
                    self._words.vector_of[token]
                    for token in tokens
                    if token in self._words.vector_of
                ]
                pooled = sum(vectors, np.zeros(32)) / max(len(vectors), 1e-8)
                yield row["dataset"], row["document_id"], len(vectors), pooled.tolist()

    def find_candidates(self):
        candidates = (
            (key, self._words.candidates(text)) for key, text in self._objects
        )
        return [
            (key, ngram, length(ngram), count)
            for key, counts in candidates
            for ngram, count in counts.items()
        ]

    def find_candidates_custom_pattern(self):
        for corpus, documents in self._corpora.items():
            counts = Counter()
            for _, text in documents:
                counts.update(self._words.candidates(text, 5, WIDE_PATTERN))
            yield from (
                (corpus, ngram, self._words.tags(ngram), count)
                for ngram, count in counts.items()
            )

    def _contributing(self, text):
        counts = self._words.candidates(text)
        weights = self._words.contributions(text)
        return [
            (ngram, count, weights[ngram])
            for ngram, count in counts.items()
            if weights[ngram] > 0
        ]

    def candidate_contributions(self):
        return [
            (key, ngram, length(ngram), n, c)
            for key, text in self._objects
            for ngram, n, c in self._contributing(text)
        ]

    def candidate_funnel(self):
        stage_counts = defaultdict(Counter)
        for corpus, text in self._documents:
            weights = self._words.contributions(text)
            for ngram in language.windows(text):
                stages_passed = (
                    1
                    + language.is_wellformed(ngram)
                    + (ngram in weights)
                    + (weights.get(ngram, 0) > 0)
                )
                stage_counts[dataset(corpus), length(ngram)].update(
                    range(stages_passed)
                )
        return [
            (*key, *(counts[stage] for stage in range(4)))
            for key, counts in stage_counts.items()
        ]

    # Manifests and counts

    @cached_property
    def _feeds(self):
        rows = self._selected(
            self._table("source_texts"), "en", "", 1738368000000, 1751328000000
        )
        return grouped((row["feed"], row) for row in rows)

    @staticmethod
    def _selected(rows, language_code, country_code, start, end):
        rows = (
            row
            for row in rows
            if (row["language_code"], row["country_code"])
            == (language_code, country_code)
        )
        rows = (
            row
            for row in rows
            if row["text"] is not None and row["timestamp_ms"] is not None
        )
        return [row for row in rows if start <= row["timestamp_ms"] < end]

    def manifest_from_objects(self):
        parts = numbered(
            {
                corpus: split_into_quarters(documents)
                for corpus, documents in self._corpora.items()
            }
        )
        return [
            (corpus, part_no, *document)
            for corpus, part_no, part in parts
            for document in part
        ]

    def manifest_from_table(self):
        return [
            (row["feed"], row["file_id"], row["doc_id"], row["text"])
            for rows in self._feeds.values()
            for row in rows
        ]

    def plan_experiment_corpora(self):
        plans = defaultdict(set)
        for key, _ in self._objects:
            if name := parsing.parse_folder_name(key):
                plans[dataset(name), "document"].add((key, name))
                plans[dataset(name), "folder"].add((key[: key.rindex("/") + 1], name))
        return numbered(
            {
                plan: [run[::-1] for run in sorted(runs)[:1000]]
                for plan, runs in plans.items()
            }
        )

    def map_ngram_partials(self):
        for corpus, part_no, texts in numbered(
            {name: object_parts(docs) for name, docs in self._corpora.items()}
        ):
            for ngram, values in self._words.partials(texts).items():
                yield corpus, part_no, length(ngram), ngram, *values

    @cached_property
    def _folder_totals(self):
        return {
            corpus: self._words.totals(object_parts(docs))
            for corpus, docs in self._corpora.items()
        }

    @staticmethod
    def _flat(totals):
        return [
            (corpus, *key, *values)
            for corpus, metrics in totals.items()
            for key, values in metrics.items()
        ]

    def compute_ngram_metrics(self):
        return self._flat(self._folder_totals)

    def phrase_scores_document_scope(self):
        word_freq = self._window_counts(1)
        candidates = (
            (corpus, row)
            for corpus, text in self._documents
            for row in self._contributing(text)
        )
        for (corpus, ngram), rows in grouped(
            ((corpus, row[0]), row[1:]) for corpus, row in candidates
        ).items():
            freq, contrib = map(sum, zip(*rows))
            counts = [word_freq[corpus, word] for word in ngram.split()]
            yield corpus, ngram, freq, contrib, ranking.score(
                len(counts), freq, contrib, counts
            )

    # Archived partial aggregates

    def _partials(self):
        for metric_idx, metric in enumerate(("freq", "contrib")):
            for row in self._table(f"{metric}_partials"):
                if (
                    row["ngram"] is not None
                    and row["ngram_len"] >= 1
                    and 0 < (row[metric] or 0) < float("inf")
                ):
                    yield (row["corpus_id"], row["ngram_len"], row["ngram"]), (
                        metric_idx,
                        row[metric],
                        row["written_at"],
                    )

    @cached_property
    def _archive(self):
        totals = defaultdict(dict)
        for (corpus, *key), partials in grouped(self._partials()).items():
            totals[corpus][tuple(key)] = [
                sum(row[1] for row in partials if row[0] == idx) or None
                for idx in (0, 1)
            ]
        return totals

    @cached_property
    def _checked(self):
        return {
            corpus: ranking.validate_and_score(totals)
            for corpus, totals in self._archive.items()
        }

    def _best(self, top_k=100):
        return {
            corpus: ranking.best(scores, top_k)
            for corpus, (scores, _) in self._checked.items()
            if scores
        }

    def _vectors(self, phrases):
        return np.array([self._words.vector(ngram) for ngram, _ in phrases])

    def reduce_ngram_partials(self):
        return self._flat(self._archive)

    stream_ngram_totals = reduce_ngram_partials

    def merge_ngram_partials(self):
        is_new = grouped(
            (key, partial[2].timestamp() >= CUTOFF) for key, partial in self._partials()
        )
        for row in self.reduce_ngram_partials():
            yield *row, (
                "inserted"
                if all(is_new[row[:3]])
                else "updated" if any(is_new[row[:3]]) else "unchanged"
            )

    def ngram_length_profile(self):
        for key, rows in grouped(
            (row[:2], row[3:]) for row in self.reduce_ngram_partials()
        ).items():
            counts = [freq for freq, _ in rows if freq]
            yield *key, len(counts), sum(counts), sum(
                contrib is not None for _, contrib in rows
            )

    def most_frequent_ngrams(self):
        frequencies = grouped(
            (row[:2], row[2:4]) for row in self.reduce_ngram_partials() if row[3]
        )
        return numbered(
            {key: ranking.sort_by_score(rows) for key, rows in frequencies.items()}
        )

    def check_ngram_integrity(self):
        return [
            (corpus, *error)
            for corpus, (_, errors) in self._checked.items()
            for error in errors
        ]

    def score_phrases(self):
        return [
            (corpus, *row, not errors)
            for corpus, (scores, errors) in self._checked.items()
            for row in scores
        ]

    def top_scored_phrases(self):
        return numbered(self._best())

    def pairwise_phrase_distances(self):
        for corpus, phrases in self._best().items():
            matrices = [
                ranking.distance_matrix(self._vectors(phrases), metric)
                for metric in ("cosine", "l2", "l1")
            ]
            values = np.dstack([1 - matrices[0], *matrices]).round(9).tolist()
            yield from (
                (corpus, a + 1, b + 1, *values[a][b])
                for b in range(len(phrases))
                for a in range(b)
            )

    @cached_property
    def _members(self):
        return [
            (corpus, *row)
            for corpus, top in self._best().items()
            for row in ranking.members(top, self._words)
        ]

    def cluster_phrases(self):
        return [row[:5] for row in self._members]

    def cluster_pagerank(self):
        return [row[:4] + row[5:] for row in self._members]

    def cluster_phrases_by_metric(self):
        for corpus, phrases in self._best().items():
            for metric, threshold in (("euclidean", 0.75), ("manhattan", 3.5)):
                for cluster in ranking.compute_clusters(
                    self._vectors(phrases), metric, threshold
                ):
                    yield corpus, metric, cluster[0] + 1, [
                        phrases[index][0] for index in cluster
                    ]

    def corpus_phrase_pagerank(self):
        pageranks = {}
        for corpus, phrases in self._best(1000).items():
            ngrams, scores = zip(*phrases)
            pageranks[corpus] = zip(
                ngrams, ranking.stationary_distribution(self._vectors(phrases), scores)
            )
        return numbered(pageranks)

    def build_phrase_hierarchy(self):
        for corpus, phrases in self._best(None).items():
            merges, members = ranking.compute_merges(self._vectors(phrases)), list(
                ranking.members(phrases, self._words)
            )
            terms = {
                cluster: ngram
                for _, ngram, cluster, *_, is_representative in members
                if is_representative
            }
            for rank, ngram, cluster, *_ in members:
                linkage = (
                    (merges[rank - 1][0] + 1, *merges[rank - 1][1:])
                    if rank > 1
                    else (None, None, len(phrases))
                )
                yield corpus, rank, ngram, *linkage, terms[cluster]

    def cut_phrase_hierarchy(self):
        ranked = self._best(None).items()
        return [
            (corpus, *row[:4])
            for corpus, phrases in ranked
            for row in ranking.members(phrases, self._words, threshold=0.5)
        ]

    def _sound(self):
        return {
            corpus: scores
            for corpus, (scores, errors) in self._checked.items()
            if scores and not errors
        }

    def select_keyphrases(self):
        return numbered(
            {
                corpus: ranking.keyphrases(scores, self._words)
                for corpus, scores in self._sound().items()
            }
        )

    def keyphrase_parameter_sweep(self):
        for corpus, scores in self._sound().items():
            for top_k, percent in (
                (top_k, percent) for top_k in (100, 1000) for percent in (10, 30, 40)
            ):
                clusters = ranking.compute_clusters(
                    self._vectors(ranking.best(scores, top_k)), "cosine", percent / 100
                )
                selected = ranking.keyphrases(
                    scores, self._words, top_k, "cosine", percent / 100
                )
                yield corpus, top_k, percent, len(clusters), [
                    phrase for phrase, _ in selected
                ]

    # End-to-end extraction

    def _select(self, totals, *selection_args):
        return ranking.keyphrases(
            ranking.validate_and_score(totals)[0], self._words, *selection_args
        )

    def _extract(self, corpora, partition_fn):
        return {
            key: self._select(self._words.totals(partition_fn(docs)))
            for key, docs in corpora.items()
        }

    @cached_property
    def _folder_keyphrases(self):
        return {
            corpus: self._select(totals)
            for corpus, totals in self._folder_totals.items()
        }

    @cached_property
    def _object_keyphrases(self):
        return self._extract(dict(self._objects), lambda text: [[text]])

    def keyphrases_from_objects(self):
        return numbered(self._folder_keyphrases)

    def refresh_changed_corpora(self):
        phrases = {
            corpus: [phrase for phrase, _ in scored]
            for corpus, scored in self._folder_keyphrases.items()
        }
        return [
            (name, "created", len(docs), 0, 0, [], phrases.get(name, []))
            for name, docs in self._corpora.items()
        ]

    def keyphrases_by_folder(self):
        folders = grouped(
            (key[: key.rfind("/") + 1], (key, text))
            for key, text in self._objects
            if text is not None
        )
        return numbered(self._extract(folders, object_parts))

    def keyphrases_from_table(self):
        return numbered(self._extract(self._feeds, row_parts))

    def keyphrases_per_document(self):
        return numbered(self._object_keyphrases)

    def keyphrases_by_month(self):
        rows = self._selected(
            self._table("source_texts"), "en", "", 1735689600000, 1751328000000
        )
        dated_rows = (
            (
                row,
                datetime.datetime.fromtimestamp(
                    row["timestamp_ms"] // 1000, datetime.UTC
                ),
            )
            for row in rows
        )
        keyphrases = self._extract(
            grouped(((row["feed"], time.month), row) for row, time in dated_rows),
            row_parts,
        )
        for feed, month, rank, phrase, score in numbered(keyphrases):
            is_new = phrase not in dict(keyphrases.get((feed, month - 1), []))
            yield feed, datetime.date(2025, month, 1), rank, phrase, score, is_new

    def keyphrases_by_locale(self):
        rows = (
            ((row["language_code"], row["country_code"]), row)
            for row in self._table("source_texts")
        )
        rows = (
            (codes, row) for codes, row in rows if None not in (*codes, row["text"])
        )
        locales = grouped(
            (codes, row)
            for codes, row in rows
            if tuple(map(len, codes)) in ((2, 0), (2, 2))
        )
        return numbered(self._extract(locales, row_parts))

    # Requests and registry

    @cached_property
    def _requests(self):
        return [
            Request(row["corpus_id"], *parsing.parse_request(row))
            for row in self._table("corpus_requests")
        ]

    @cached_property
    def _rows_by_feed(self):
        return grouped((row["feed"], row) for row in self._table("source_texts"))

    def _requested(self, req):
        if req.state != "CREATING":
            return [], []
        if req.prefix:
            return [
                (key, text)
                for key, text in self._objects
                if key.startswith(req.prefix) and text is not None
            ], []
        return [], self._selected(
            self._rows_by_feed.get(req.table, []),
            req.language,
            req.country,
            req.start,
            req.end,
        )

    def register_corpus_requests(self):
        return map(tuple, self._requests)

    def request_manifests(self):
        for req in self._requests:
            objects, rows = self._requested(req)
            yield from ((req.id, key, None, None, text) for key, text in objects)
            yield from (
                (req.id, None, row["file_id"], row["doc_id"], row["text"])
                for row in rows
            )

    @cache
    def _served_phrases(self, req):
        objects, rows = self._requested(req)
        try:
            candidate_rule = req.max_length, req.pattern or language.NOUN_PHRASE_PATTERN
            totals = self._words.totals(
                object_parts(objects) + row_parts(rows), *candidate_rule
            )
        except re.error:
            totals = {}
        return self._select(totals, req.top_k, req.metric, req.threshold)

    def _serve(self, req):
        phrases = [phrase for phrase, _ in self._served_phrases(req)]
        return (
            req.id,
            req.tag,
            "READY" if phrases else req.state.replace("CREATING", "FAILED"),
            phrases,
        )

    def run_corpus_requests(self):
        return map(self._serve, self._requests)

    def rebuild_failed_corpora(self):
        failed_ids = {corpus for _, corpus, *_ in self.retry_failed_corpora()}
        for corpus, _, *values in (
            req for req in self._requests if req.id in failed_ids
        ):
            values[6:8] = (
                bound // 1000 if bound < 10**10 else bound for bound in values[6:8]
            )
            body = json.dumps(dict(zip(REQUEST_FIELDS, values)))
            settings = parsing.parse_request(
                {"body": body, "received_at": datetime.datetime.now(datetime.UTC)}
            )
            yield self._serve(Request(f"{corpus}-retry", *settings))

    @cached_property
    def _received(self):
        return {
            row["corpus_id"]: row["received_at"]
            for row in self._table("corpus_requests")
        }

    @cached_property
    def _replayed(self):
        """Replay events, returning each corpus's ``(state, time)`` history and each event with its prior state."""
        histories = {
            req.id: [(req.state, self._received[req.id])]
            for req in self._requests
            if req.state != "REJECTED"
        }
        events = {
            (row["event_time"], row["event_id"]): row
            for row in self._table("corpus_events")
        }
        event_log = []
        for _, event in sorted(events.items()):
            history = histories.get(event["corpus_id"], [(None, None)])
            event_log.append((event, history[-1][0]))
            if (transition := (history[-1][0], event["kind"])) in TRANSITIONS:
                history.append((TRANSITIONS[transition], event["event_time"]))
        return histories, event_log

    def _items(self):
        latest = {
            corpus: history[-1]
            for corpus, history in self._replayed[0].items()
            if history[-1][0]
        }
        return [(req, *latest[req.id]) for req in self._requests if req.id in latest]

    def registry_current_state(self):
        return [
            (req.id, req.name, state, updated_at)
            for req, state, updated_at in self._items()
        ]

    def delete_corpora(self):
        histories, event_log = self._replayed
        for event, prior_state in event_log:
            if event["kind"] == "delete_requested":
                outcome = {
                    None: "NOT_FOUND",
                    "READY": "ACCEPTED",
                    "FAILED": "ACCEPTED",
                }.get(prior_state, "IGNORED")
                is_removed = (
                    outcome == "ACCEPTED"
                    and histories[event["corpus_id"]][-1][0] is None
                )
                yield event["event_id"], event[
                    "corpus_id"
                ], prior_state, outcome, is_removed

    def retry_failed_corpora(self):
        states = {
            corpus: [state for state, _ in history]
            for corpus, history in self._replayed[0].items()
        }
        for name, attempts in grouped(
            (req.name, req) for req in self._requests if req.id in states
        ).items():
            last = max(attempts, key=lambda req: (self._received[req.id], req.id))
            if "FAILED" in states[last.id]:
                failures = sum("FAILED" in states[req.id] for req in attempts)
                yield name, last.id, last.prefix, last.table, len(
                    attempts
                ), failures, states[last.id][-1] == "FAILED"

    def ready_corpora_scan(self):
        ready = (
            req
            for req, state, _ in self._items()
            if state == "READY" and req.name.startswith("abstracts-")
        )
        return [
            (
                req.id,
                req.name,
                req.name.rpartition("-")[2],
                req.tag,
                req.max_length,
                req.top_k,
            )
            for req in ready
        ]

    # Labelled datasets

    def _token_rows(self, crowd):
        rows = (
            row
            for row in self._table("token_rows")
            if (row["dataset"] == "crowd") == crowd
        )
        return [
            row
            for row in rows
            if row["document_id"] is not None and row["tokens"] is not None
        ]

    def ingest_token_datasets(self):
        for row in self._token_rows(crowd=False):
            text = " ".join(token for token in row["tokens"] if token is not None)
            if row["dataset"] == "indexed":
                text = text.replace("-LRB-", "(").replace("-RRB-", ")")
            yield row["dataset"], row["document_id"], text, row["keyphrases"] or []

    def ingest_detokenized_dataset(self):
        for row in self._token_rows(crowd=True):
            text, separator = "", ""
            for token in filter(None, row["tokens"]):
                text += (
                    ""
                    if token
                    in ". , ; : ? ! % ... ) ] } '' n't 's 'm 'd 'll 're 've".split()
                    else separator
                )
                text += '"' if token in ("``", "''") else token
                separator = "" if token in "( [ { $ # ``".split() else " "
            yield row["document_id"], text, row["keyphrases"] or []

    def ingest_article_datasets(self):
        articles = defaultdict(list)
        for row in sorted(self._table("article_rows"), key=lambda row: row["row_no"]):
            fields = (
                ("title", "abstract", "full_text")
                if row["dataset"] == "press"
                else ("full_text",)
            )
            text = "\n".join(row[field] or "" for field in fields)
            articles[row["dataset"]].append(
                (row["row_no"], text, row["keywords"] or [])
            )
        return numbered(articles)

    def _files(self, pattern):
        rows = sorted(
            self._table("dataset_files"),
            key=lambda row: (row["modified_at"], row["file_path"]),
        )
        return [
            (match[1], row["file_bytes"])
            for row in rows
            if (match := re.fullmatch(pattern, row["file_path"]))
        ]

    def ingest_document_files(self):
        """Return the expected document rows, excluding the ingestion timestamp."""
        texts = (
            (stem, parsing.decoded(content))
            for stem, content in self._files(r"docs/([^/]+)\.txt")
        )
        return [
            (stem, text.replace("\r\n", "\n").replace("\r", "\n"), "en", "")
            for stem, text in texts
            if text is not None
        ]

    def ingest_key_files(self):
        texts = (
            (stem, parsing.decoded(content))
            for stem, content in self._files(r"keys/([^/]+)\.key")
        )
        return [
            (stem, [line for line in text.splitlines() if length(line) > 1])
            for stem, text in texts
            if text is not None
        ]

    def ingest_topic_files(self):
        texts, gold = {}, {}
        for _, content in self._files(r"topics/([^/]+)\.json"):
            for topic_id, topic in (parsing.topics(content) or {}).items():
                gold[topic_id] = topic.get("keyphrases") or []
                documents = (topic.get("documents") or {}).items()
                texts.update(
                    {
                        (topic_id, name): text
                        for name, text in documents
                        if text is not None
                    }
                )
        return [(*key, text, gold[key[0]]) for key, text in texts.items()]

    def replay_file_store(self):
        texts = dict(row[:2] for row in self.ingest_document_files())
        keyphrases = dict(self.ingest_key_files())
        for path, content in (
            (row["file_path"], row["file_bytes"])
            for row in self._table("dataset_files")
        ):
            parsed = "other", False, [], []
            if match := re.fullmatch(r"docs/([^/]+)\.txt", path):
                parsed = (
                    "document",
                    match[1] in texts,
                    [texts[match[1]]] if match[1] in texts else [],
                    [],
                )
            elif match := re.fullmatch(r"keys/([^/]+)\.key", path):
                parsed = (
                    "keys",
                    match[1] in keyphrases,
                    [],
                    keyphrases.get(match[1], []),
                )
            elif re.fullmatch(r"topics/[^/]+\.json", path):
                topics = [
                    topic
                    for _, topic in sorted((parsing.topics(content) or {}).items())
                ]
                docs = [
                    text
                    for topic in topics
                    for _, text in sorted((topic.get("documents") or {}).items())
                ]
                gold = [
                    phrase
                    for topic in topics
                    for phrase in topic.get("keyphrases") or []
                ]
                parsed = (
                    "topics",
                    parsing.topics(content) is not None,
                    [text for text in docs if text is not None],
                    gold,
                )
            yield path, len(content), *parsed

    # Stored runs and evaluation

    @cached_property
    def _lines(self):
        rows = (
            row
            for row in self._table("stored_keyphrases")
            if None not in (row["keyphrase"], row["score"])
        )
        return [row for row in rows if np.isfinite(row["score"])]

    @cached_property
    def _stored(self):
        phrases_by_tag = grouped(
            (row["tag"], (row["keyphrase"], row["score"])) for row in self._lines
        )
        return {
            tag: ranking.sort_by_score(phrases)
            for tag, phrases in phrases_by_tag.items()
        }

    @cached_property
    def _gold(self):
        pairs = []
        for row in sorted(
            self._table("gold_objects"), key=lambda row: row["object_key"]
        ):
            tag = parsing.parse_folder_name(row["object_key"], "keyphrases")
            phrases = (parsing.parse_json_object(row["body"]) or {}).get("keyphrases")
            if (
                tag
                and isinstance(phrases, list)
                and parsing.all_strings_or_none(phrases)
            ):
                pairs += [(tag, phrase) for phrase in phrases if phrase]
        return grouped(pairs)

    def _sides(self, tag, predictions=None):
        return (self._stored if predictions is None else predictions).get(
            tag, []
        ), self._gold.get(tag, [])

    def read_keyphrases(self):
        return numbered(self._stored)

    def rank_keyphrases_across_corpora(self):
        runs = grouped(
            ((row["tag"], row["file_name"]), (row["keyphrase"], row["score"]))
            for row in self._lines
        )
        phrases = sorted({row["keyphrase"] for row in self._lines})
        scores = np.array(
            [
                [dict(sorted(run)).get(phrase, -np.inf) for phrase in phrases]
                for run in runs.values()
            ]
        )
        incidence = np.isfinite(scores).astype(int)
        vectors = np.array([self._words.vector(phrase) for phrase in phrases])
        restart = (
            np.exp(scores - scores.max()).sum(0) / np.exp(scores - scores.max()).sum()
        )
        edge_weights = (
            np.maximum(vectors @ vectors.T, 0)
            * (incidence.T @ incidence)
            * (1 - np.eye(len(phrases)))
        )
        transition_matrix = np.array(
            [row / row.sum() if row.any() else restart for row in edge_weights]
        )
        pageranks = np.linalg.solve(
            np.eye(len(phrases)) - 0.85 * transition_matrix.T, 0.15 * restart
        )
        return list(zip(phrases, incidence.sum(0).tolist(), pageranks.tolist()))

    def read_references(self):
        return numbered(self._gold)

    def drop_contained_phrases(self):
        runs = grouped(
            ((row["tag"], row["file_name"]), (row["keyphrase"], row["score"]))
            for row in self._lines
        )
        return numbered(
            {run: ranking.uncontained(phrases) for run, phrases in runs.items()}
        )

    def compare_keyphrase_runs(self):
        rows = (
            row
            for row in self._table("stored_keyphrases")
            if row["keyphrase"] is not None
        )
        files = grouped(((row["tag"], row["file_name"]), row) for row in rows)
        runs = grouped(
            (
                tag,
                (
                    max(row["run_epoch"] for row in group),
                    name,
                    {row["keyphrase"] for row in group},
                ),
            )
            for (tag, name), group in files.items()
        )
        for tag, group in runs.items():
            for (_, previous, old), (_, name, new) in zip(
                sorted(group), sorted(group)[1:]
            ):
                overlap = len(old & new)
                yield tag, name, previous, overlap, len(new - old), len(
                    old - new
                ), overlap / len(old | new)

    def upsert_latest_keyphrases(self):
        for tag, rows in grouped((row["tag"], row) for row in self._lines).items():
            latest_run, latest_rows = max(
                grouped(
                    ((row["run_epoch"], row["file_name"]), row) for row in rows
                ).items()
            )
            for phrase, scores in grouped(
                (row["keyphrase"], row["score"]) for row in latest_rows
            ).items():
                yield tag, phrase, max(scores), *latest_run

    def audit_dataset_store(self):
        sources = self._corpora, self._gold, self._stored
        counts_by_tag = {
            tag: [len(source.get(tag, [])) for source in sources]
            for tag in set().union(*sources)
        }
        return [(tag, *counts, all(counts)) for tag, counts in counts_by_tag.items()]

    def normalize_retrieved_phrases(self):
        return numbered(
            {tag: ranking.split_entries(*self._sides(tag)) for tag in self._stored}
        )

    def corpus_hit_counts(self):
        return [
            (tag, *ranking.hit_counts(*self._sides(tag)))
            for tag in {*self._stored, *self._gold}
        ]

    def _exact_match(self, tags, predictions=None):
        datasets = grouped(
            (dataset(tag), ranking.hit_counts(*self._sides(tag, predictions)))
            for tag in tags
        )
        return [
            (name, len(counts), *ranking.micro_average(counts))
            for name, counts in datasets.items()
        ]

    def evaluate_exact_match(self):
        return self._exact_match(self._corpora)

    def _registered(self):
        return {req.name for req, *_ in self._items() if "-" in req.name}

    def evaluate_registered_corpora(self):
        return self._exact_match(self._registered())

    def evaluate_at_cutoffs(self):
        for cutoff in (5, 10, 15, 100):
            predictions = {
                tag: phrases[:cutoff] for tag, phrases in self._stored.items()
            }
            yield from (
                (name, cutoff, *metrics)
                for name, _, *metrics in self._exact_match(self._corpora, predictions)
            )

    def experiment_exact_match(self):
        return self._exact_match(self._corpora, self._folder_keyphrases)

    def tune_distance_threshold(self):
        trials = defaultdict(list)
        for percent in (10, 20, 30, 40, 50):
            predictions = {
                tag: self._select(group, 100, "cosine", percent / 100)
                for tag, group in self._folder_totals.items()
            }
            for name, _, tp, fp, fn, *_ in self._exact_match(
                self._corpora, predictions
            ):
                trials[name].append(
                    (percent, tp, fp, fn, Fraction(2 * tp, 2 * tp + fp + fn or 1))
                )
        for name, group in trials.items():
            yield from (
                (
                    name,
                    *row[:4],
                    float(row[4]),
                    row == max(group, key=lambda trial: trial[4]),
                )
                for row in group
            )

    def rouge_l_pairs(self):
        for tag, references in self._gold.items():
            for rank, (keyphrase, _) in enumerate(
                self._stored.get(tag, [])[: len(references)], 1
            ):
                for reference_no, gold in enumerate(references, 1):
                    lcs, *metrics = ranking.rouge(keyphrase, gold, stemmed=False)
                    yield tag, rank, reference_no, lcs, *map(float, metrics)

    def best_reference_matches(self):
        return [
            (tag, *row)
            for tag in self._gold
            for row in ranking.best_matches(*self._sides(tag))
        ]

    def _rouge_l(self, tags, predictions=None):
        def average_best_matches(tag):
            return np.mean(
                [
                    row[-3:]
                    for row in ranking.best_matches(*self._sides(tag, predictions))
                ]
                or [(0, 0, 0)],
                0,
            )

        datasets = grouped((dataset(tag), average_best_matches(tag)) for tag in tags)
        return [
            (name, len(means), *np.mean(means, 0).tolist())
            for name, means in datasets.items()
        ]

    def evaluate_rouge_l(self):
        return self._rouge_l(self._corpora)

    def evaluate_registered_rouge_l(self):
        return self._rouge_l(self._registered())

    def experiment_rouge_l(self):
        corpus_keys = (
            (corpus, key)
            for corpus, documents in self._corpora.items()
            for key, _ in documents
        )
        pooled = grouped(
            (corpus, phrase)
            for corpus, key in corpus_keys
            for phrase in self._object_keyphrases[key]
        )
        return self._rouge_l(
            self._corpora,
            {
                corpus: ranking.sort_by_score(phrases)
                for corpus, phrases in pooled.items()
            },
        )

    def missed_gold_phrases(self):
        for tag, documents in self._corpora.items():
            for gold in set(self._gold.get(tag, [])) - set(
                ranking.split_entries(*self._sides(tag))
            ):
                yield tag, gold, any(
                    gold.lower() in text.lower() for _, text in documents
                )

    def candidate_gold_coverage(self):
        coverage = defaultdict(list)
        for tag, documents in self._corpora.items():
            candidates = {
                ngram.lower()
                for _, text in documents
                for ngram in self._words.candidates(text)
            }
            for gold in set(self._gold.get(tag, [])):
                for max_len in (2, 3, 5, 10):
                    coverage[dataset(tag), max_len].append(
                        gold.lower() in candidates and length(gold) <= max_len
                    )
        return [
            (*key, len(flags), sum(flags), sum(flags) / len(flags))
            for key, flags in coverage.items()
        ]

    def lookup_gold_frequencies(self):
        for tag, phrases in self._gold.items():
            for gold in set(phrases):
                key = length(gold), " ".join(gold.split())
                yield tag, gold, key[0], self._folder_totals.get(tag, {}).get(
                    key, (None,)
                )[0]

    # Multi-stage pipelines

    def build_corpora_in_stages(self):
        partial_counts = Counter(row[0] for row in self.map_ngram_partials())
        for corpus, documents in self._corpora.items():
            totals, num_parts = self._folder_totals[corpus], sum(
                map(bool, split_into_quarters(documents))
            )
            sums = sum(x[0] for x in totals.values()), float(
                sum(x[1] or 0 for x in totals.values())
            )
            num_scored = len(ranking.validate_and_score(totals)[0])
            phrases = [x for x, _ in self._folder_keyphrases[corpus]]
            yield corpus, len(documents), num_parts, partial_counts[corpus], len(
                totals
            ), *sums, num_scored, phrases

    @staticmethod
    def _judged(phrases, references):
        rouge_l = float(
            np.mean(
                [row[-1] for row in ranking.best_matches(phrases, references)] or [0]
            )
        )
        return (
            len(phrases),
            len(references),
            *ranking.hit_counts(phrases, references),
            rouge_l,
        )

    def evaluate_tags(self):
        return [
            (tag, *self._judged(*self._sides(tag)))
            for tag in {*self._stored, *self._gold}
        ]

    def evaluate_served_requests(self):
        accepted = (
            (req.tag, self._served_phrases(req))
            for req in self._requests
            if req.state != "REJECTED"
        )
        for tag, runs in grouped(accepted).items():
            yield tag, sum(map(bool, runs)), *self._judged(
                ranking.sort_by_score(sum(runs, [])), self._gold.get(tag, [])
            )

    def experiment_from_raw_datasets(self):
        labelled = [
            *self.ingest_token_datasets(),
            *(("crowd", *row) for row in self.ingest_detokenized_dataset()),
        ]
        labelled += [
            (name, str(number), text, gold)
            for name, number, _, text, gold in self.ingest_article_datasets()
        ]
        single_docs = [row[:3] for row in labelled] + [
            ("files", *row[:2]) for row in self.ingest_document_files()
        ]
        topics = grouped(
            (("topics", row[0]), row[1:]) for row in self.ingest_topic_files()
        )
        inputs = [(row[:2], [("", row[2])]) for row in single_docs]
        inputs += [
            (key, [(name + ".txt", text) for name, text, _ in rows])
            for key, rows in topics.items()
        ]
        gold_lists = [(row[:2], row[3]) for row in labelled] + [
            (key, rows[0][2]) for key, rows in topics.items()
        ]
        gold_lists = grouped(
            gold_lists
            + [(("files", stem), gold) for stem, gold in self.ingest_key_files()]
        )
        corpus_metrics = []
        for key, doc_sets in grouped(inputs).items():
            phrases = ranking.sort_by_score(
                sum(self._extract(dict(enumerate(doc_sets)), object_parts).values(), [])
            )
            references = sum(
                sorted([*filter(None, gold)] for gold in gold_lists.get(key, [])), []
            )
            corpus_metrics.append(
                (
                    key[0],
                    (sum(map(len, doc_sets)), *self._judged(phrases, references)[2:]),
                )
            )
        for name, rows in grouped(corpus_metrics).items():
            documents = sum(row[0] for row in rows)
            rouge_l = sum(row[4] for row in rows) / len(rows)
            yield name, len(rows), documents, *ranking.micro_average(
                row[1:4] for row in rows
            ), rouge_l

    def index_documents_by_keyphrase(self):
        for tag, rank, keyphrase, _ in self.keyphrases_from_objects():
            clusters = self._clusters_of(tag)
            for key, _ in self._corpora[tag]:
                matches = [
                    window
                    for window in self._windows_of(key)
                    if clusters.get(window[0]) == clusters[keyphrase]
                ]
                if matches:
                    num_exact = sum(ngram == keyphrase for ngram, _ in matches)
                    yield tag, rank, keyphrase, key, num_exact, len(matches), min(
                        context_no for _, context_no in matches
                    )

    @cache
    def _clusters_of(self, tag):
        top_phrases = ranking.best(
            ranking.validate_and_score(self._folder_totals[tag])[0]
        )
        return {
            ngram: cluster
            for _, ngram, cluster, *_ in ranking.members(top_phrases, self._words)
        }

    @cache
    def _windows_of(self, key):
        contexts = enumerate(language.contexts(dict(self._objects)[key]), 1)
        return [
            (ngram, context_no)
            for context_no, context in contexts
            for ngram in language.windows(context + ".")
        ]

    # Streaming jobs

    def backfill_objects(self):
        return [
            (key, parsing.parse_folder_name(key), text) for key, text in self._objects
        ]

    def stream_upsert_documents(self):
        sort_cols = (
            "arrived_at",
            "file_id",
            "feed",
            "text",
            "timestamp_ms",
            "language_code",
            "country_code",
        )
        for doc_id, rows in grouped(
            (row["doc_id"], row) for row in self._table("source_texts")
        ).items():
            latest = max(
                rows,
                key=lambda row: [
                    (row[name] is not None, row[name]) for name in sort_cols
                ],
            )
            yield doc_id, *(latest[name] for name in (*sort_cols[2:], "file_id"))

    def stream_document_keyphrases(self):
        keyphrases = self._object_keyphrases.items()
        return [
            (key, "READY" if scored else "FAILED", [phrase for phrase, _ in scored])
            for key, scored in keyphrases
        ]

    def stream_word_frequencies(self):
        rows = self._table("source_texts")
        counts = Counter(
            (row["feed"], word)
            for row in rows
            for word in language.windows(row["text"], 1)
        )
        return [(*key, count) for key, count in counts.items()]

    def stream_daily_candidates(self):
        daily_counts = defaultdict(Counter)
        for row in self._table("source_texts"):
            if None not in (row["timestamp_ms"], row["language_code"]):
                candidates = {
                    ngram: n
                    for ngram, n in self._words.candidates(row["text"]).items()
                    if length(ngram) > 1
                }
                daily_counts[
                    row["language_code"], row["timestamp_ms"] // 86400000
                ].update(candidates)
        return numbered(
            {
                day: ranking.sort_by_score(counts.items())[:100]
                for day, counts in daily_counts.items()
            }
        )

    def stream_feed_ngram_metrics(self):
        return self._flat(
            {
                feed: self._words.totals(row_parts(rows))
                for feed, rows in self._feeds.items()
            }
        )

    stream_top_phrases = top_scored_phrases
    stream_registry_state = registry_current_state


EXACT_JOBS = sorted(name for name in vars(ExpectedResults) if not name.startswith("_"))
