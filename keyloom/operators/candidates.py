"""Extract candidate phrases (well-formed n-grams that match a POS pattern) and their similarity to the document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings, setting_columns
from keyloom.functions import arrow
from keyloom.functions.patterns import TagPattern, tag_pattern
from keyloom.functions.phrases import is_wellformed, wellformed_sql
from keyloom.functions.text import normalize_for_counting, lines, segments_sql
from keyloom.functions.vectors import safe_row_norms, dot
from keyloom.models import Model, WordListModel
from keyloom.models.base import GuardedModel
from keyloom.models.word_list import Lexicon
from keyloom.operators import encoding, ngrams
from keyloom.operators.groups import collect_sorted, join_skewed, spread
from keyloom.workspace import materialize_as_table

# Approximate bytes of text passed to the model at a time, independent of Spark's Arrow batch size.
_SLICE_BYTES = 512 << 10

# Sentinel ``ngram_len`` for error rows, which store the error message in ``ngram``.
ERROR_LENGTH = 0

_COLUMN_TYPES = {
    "ngram_len": "int",
    "ngram": "string",
    "occurrences": "bigint",
    "matches_pattern": "boolean",
    "tags": "string",
    "contribution": "double",
    "log_word_freq": "double",
}


def extract_document_ngrams(
    documents: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    measures: Sequence[str] = (),
    report_errors: bool = False,
) -> DataFrame:
    """Extract the distinct words and candidate phrases from each document's ``text``.

    Returns ``keys``, ``ngram_len``, ``ngram``, ``occurrences``, ``is_candidate`` and the requested ``measures``:
    ``tags`` or ``contribution`` (a candidate's mean cosine similarity to the document's segments). For
    ``contribution``, ``keys`` must uniquely identify the document.

    If ``settings`` is None, ``max_length``, ``pos_pattern`` and ``language_code`` are read from each document's row.

    With ``report_errors``, a model or pattern exception doesn't fail the job. The document instead produces an
    ``ERROR_LENGTH`` n-gram with a contribution but no frequency, which marks its corpus as invalid.
    """
    extract = (
        _extract_with_word_list
        if isinstance(model, WordListModel)
        else _extract_with_distinct_inference
    )
    ngrams_df = extract(
        spread(documents),
        keys,
        GuardedModel(model) if report_errors else model,
        settings,
        measures,
    )
    if report_errors:
        error_values = {
            "ngram_len": ERROR_LENGTH,
            "ngram": "error",
            "occurrences": "null",
            "matches_pattern": "true",
        }
        error_values.update({"contribution": 1} if "contribution" in measures else {})
        ngrams_df = ngrams_df.withColumns(
            {
                name: F.expr(f"if(error IS NULL, {name}, {value})")
                for name, value in error_values.items()
            }
        )
    # Validate brackets and quotes only once per row: multi-word n-grams in the filter, unigrams after it.
    is_word = F.expr("ngram_len = 1")
    wellformed = is_wellformed("ngram")
    is_candidate = F.col("matches_pattern") & (~is_word | wellformed)
    return ngrams_df.where(F.expr("ngram_len <= 1") | wellformed).select(
        *keys,
        "ngram_len",
        "ngram",
        "occurrences",
        is_candidate.alias("is_candidate"),
        *measures,
    )


def candidates(
    documents: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return only the candidate rows from ``extract_document_ngrams``."""
    return (
        extract_document_ngrams(documents, keys, model, settings, measures)
        .where("is_candidate")
        .drop("is_candidate")
    )


def extract_contributing_candidates(
    documents: DataFrame, keys: list[str], model: WordListModel, settings: Settings
) -> DataFrame:
    """Return one row per document with an array of the ``candidates`` that have a positive contribution.

    Each candidate has ``ngram_len``, ``ngram``, ``occurrences``, ``contribution`` and ``log_word_freq`` (the
    sum of its words' log counts in the document). If the pattern raises an exception for a document, its array
    is empty and ``error`` is set.
    """
    model_input = _prepare_model_input(spread(documents), keys, settings, weighed=True)
    fields = ["ngram_len", "ngram", "occurrences", "contribution", "log_word_freq"]

    def process_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> arrow.Batches:
        for chunk, phrases in _find_ngrams_in_batch(batch, lexicon, weighed=True):
            phrases = phrases.filter(
                pc.and_(
                    phrases["matches_pattern"], pc.greater(phrases["contribution"], 0)
                )
            )
            doc_ids = phrases["document"].to_numpy()
            structs = (
                phrases.select(fields)
                .take(np.argsort(doc_ids, kind="stable"))
                .to_struct_array()
            )
            candidate_lists = arrow.nest(
                structs, np.bincount(doc_ids, minlength=len(chunk))
            )
            yield arrow.extend_batch(chunk, keys, None, candidates=candidate_lists)

    schema = arrow.extend_schema(
        model_input, keys, f"candidates array<struct<{_schema_ddl(fields)}>>"
    )
    candidates_df = GuardedModel(model).map_batches(
        model_input, F.concat_ws(" ", "contexts", "segments"), process_batch, schema
    )
    wellformed = f"filter(nvl(candidates, array()), it -> {wellformed_sql('it.ngram')}) AS candidates"
    return candidates_df.selectExpr(*keys, wellformed, "error")


def gathered_totals(
    manifest: DataFrame,
    keys: list[str],
    model: WordListModel,
    settings: Settings | None,
    report_errors: bool = False,
    word_sums: bool = False,
) -> DataFrame:
    """Compute ``metrics.manifest_totals`` for corpora that each fit in a single row. Only the texts are shuffled.

    ``word_sums`` adds ``log_word_freq``: the sum of the log frequencies of an n-gram's words in its corpus.
    """
    document = F.struct(
        "part",
        "position",
        "text",
        *setting_columns(settings, "max_length", "pos_pattern"),
    )
    corpora = collect_sorted(
        manifest.select(*keys, document.alias("document")),
        keys,
        F.col("document"),
        "documents",
    )
    model_input = corpora.select(
        *keys,
        *(f"documents.{name}" for name in ("max_length", "pos_pattern")),
        F.col("documents.part").alias("parts"),
        F.transform(
            "documents.text", lambda text: lines(normalize_for_counting(text))
        ).alias("contexts"),
        F.expr(
            f"transform(documents.text, text -> {segments_sql('text')}.segment) AS segments"
        ),
    )

    def process_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> arrow.Batches:
        contexts, corpus_ids = arrow.unnest(batch["contexts"])
        for chunk in arrow.split_by_weight(
            batch,
            np.bincount(corpus_ids, _text_sizes(contexts), len(batch)),
            _SLICE_BYTES,
        ):
            yield _aggregate_corpora(chunk, keys, lexicon, word_sums)

    columns = "ngram_len int, ngram string, ngram_freq bigint, ngram_contrib double"
    schema = arrow.extend_schema(
        model_input, keys, f"{columns}, log_word_freq double" if word_sums else columns
    )
    text = F.expr("concat_ws(' ', flatten(array_compact(contexts || segments)))")
    totals = (GuardedModel(model) if report_errors else model).map_batches(
        model_input, text, process_batch, schema
    )
    # Bracket and quote validation depends only on the n-gram, so it runs after aggregation.
    is_word = F.expr("ngram_len = 1")
    wellformed = is_wellformed("ngram")
    totals = totals.where(F.expr("nvl(ngram_len, 1) = 1") | wellformed)
    contributes = F.isnotnull("ngram_contrib") & (~is_word | wellformed)
    totals = totals.withColumn(
        "ngram_contrib", F.when(contributes, F.col("ngram_contrib"))
    )
    if not report_errors:
        return totals
    error_values = {
        "ngram_len": ERROR_LENGTH,
        "ngram": "error",
        "ngram_freq": "null",
        "ngram_contrib": 1,
    }
    error_overrides = {
        name: F.expr(f"if(error IS NULL, {name}, {value})")
        for name, value in error_values.items()
    }
    return totals.withColumns(error_overrides).drop("error")


def _sum_log_word_freq(
    corpus_ids: np.ndarray, phrases: pa.Array, freq: np.ndarray
) -> np.ndarray:
    """Compute ``log_word_freq`` from complete corpus totals, which must include each phrase's words as unigrams."""
    words, phrase_lengths = arrow.split_words(phrases)
    phrase_ids = np.repeat(np.arange(len(phrase_lengths)), phrase_lengths)
    corpus_word_ids, _ = arrow.factorize_pairs(
        corpus_ids[phrase_ids], words.indices.to_numpy()
    )
    word_freq = np.bincount(
        corpus_word_ids, np.where(phrase_lengths == 1, freq, 0)[phrase_ids]
    )
    return np.bincount(
        phrase_ids, np.log(word_freq)[corpus_word_ids], len(phrase_lengths)
    ).astype(float)


def _aggregate_corpora(
    corpora: pa.RecordBatch, keys: list[str], lexicon: Lexicon, word_sums: bool = False
) -> pa.RecordBatch:
    """Aggregate n-gram totals per corpus. Documents must be sorted by part and position."""
    parts, corpus_ids = arrow.unnest(corpora["parts"])
    part_ids, _ = arrow.factorize_pairs(
        corpus_ids, parts.dictionary_encode("encode").indices.to_numpy()
    )
    columns = {
        name: corpora[name].flatten()
        for name in ("contexts", "segments", "max_length", "pos_pattern")
    }
    chunk_results = _find_ngrams_in_batch(
        pa.record_batch({"number": np.arange(len(parts)), **columns}),
        lexicon,
        weighed=True,
    )
    ngram_columns = [
        "ngram_len",
        "ngram",
        "occurrences",
        "matches_pattern",
        "contribution",
    ]
    doc_ngrams = pa.concat_batches(
        [
            arrow.extend_batch(
                phrases,
                ngram_columns,
                None,
                number=chunk["number"].take(phrases["document"]),
            )
            for chunk, phrases in chunk_results
        ]
    )
    doc_ids = doc_ngrams["number"].to_numpy()
    ngram_ids = doc_ngrams["ngram"].dictionary_encode().indices.to_numpy()

    part_ngram_ids, unique_indices = arrow.factorize_pairs(part_ids[doc_ids], ngram_ids)
    first_doc_ids = doc_ids[unique_indices]
    np.minimum.at(first_doc_ids, part_ngram_ids, doc_ids)
    first_indices = np.flatnonzero(doc_ids == first_doc_ids[part_ngram_ids])
    weights = np.maximum(
        pc.if_else(
            doc_ngrams["matches_pattern"], doc_ngrams["contribution"], 0.0
        ).to_numpy(),
        0,
    )
    first_indices = first_indices[
        (weights[first_indices] > 0)
        | (doc_ngrams["ngram_len"].to_numpy()[first_indices] == 1)
    ]
    freq = np.bincount(part_ngram_ids, doc_ngrams["occurrences"].to_numpy())[
        part_ngram_ids[first_indices]
    ]

    corpus_ngram_ids, unique_indices = arrow.factorize_pairs(
        corpus_ids[doc_ids[first_indices]], ngram_ids[first_indices]
    )
    output_indices = first_indices[unique_indices]
    contrib = np.bincount(corpus_ngram_ids, weights[first_indices])
    totals = {
        **{
            name: doc_ngrams[name].take(output_indices)
            for name in ("ngram_len", "ngram")
        },
        "ngram_freq": np.bincount(corpus_ngram_ids, freq).astype(np.int64),
        "ngram_contrib": pa.array(contrib, pa.float64(), mask=contrib == 0),
    }
    output_corpus_ids = corpus_ids[doc_ids[output_indices]]
    if word_sums:
        totals["log_word_freq"] = _sum_log_word_freq(
            output_corpus_ids, totals["ngram"], totals["ngram_freq"]
        )
    return arrow.extend_batch(corpora, keys, output_corpus_ids, **totals)


def _extract_with_word_list(
    documents: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    measures: Sequence[str],
) -> DataFrame:
    """Extract n-grams with a word list model. Tags and vectors are composed per word, so no shuffle is needed."""
    needs_contribution = "contribution" in measures
    columns = ["ngram_len", "ngram", "occurrences", "matches_pattern", *measures]
    model_input = _prepare_model_input(documents, keys, settings, needs_contribution)

    def process_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> arrow.Batches:
        for chunk, phrases in _find_ngrams_in_batch(batch, lexicon, needs_contribution):
            yield arrow.extend_batch(
                chunk,
                keys,
                phrases["document"],
                **{name: phrases[name] for name in columns},
            )

    schema = arrow.extend_schema(model_input, keys, _schema_ddl(columns))
    return model.map_batches(
        model_input, F.concat_ws(" ", "contexts", "segments"), process_batch, schema
    )


def _schema_ddl(columns: list[str]) -> str:
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


def _prepare_model_input(
    documents: DataFrame, keys: list[str], settings: Settings | None, weighed: bool
) -> DataFrame:
    contexts = lines(normalize_for_counting("text")).alias("contexts")
    segments = (
        encoding.segment_texts()
        if weighed
        else F.expr("cast(array() AS array<string>) AS segments")
    )
    return documents.select(
        *keys,
        contexts,
        segments,
        *setting_columns(settings, "max_length", "pos_pattern"),
    )


def _text_sizes(contexts: pa.ListArray) -> np.ndarray:
    texts, doc_ids = arrow.unnest(contexts)
    return np.bincount(doc_ids, pc.binary_length(texts).to_numpy(), len(contexts))


def _find_ngrams_in_batch(
    batch: pa.RecordBatch, lexicon: Lexicon, weighed: bool
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield size-bounded chunks of documents with the same settings, each paired with its extracted n-grams."""
    settings_pdf = batch.select(["max_length", "pos_pattern"]).to_pandas()
    text_sizes = _text_sizes(batch["contexts"])
    for (max_length, pos_pattern), row_indices in settings_pdf.groupby(
        list(settings_pdf)
    ).indices.items():
        # Copy only the current chunk, since the full batch can be 100x larger.
        for chunk_indices in arrow.split_by_weight(
            pa.record_batch({"row": row_indices}), text_sizes[row_indices], _SLICE_BYTES
        ):
            chunk = batch.take(chunk_indices["row"])
            words = _TaggedWords(lexicon, chunk["contexts"])
            centroids = (
                encoding.mean_segment_vectors(chunk["segments"], lexicon)
                if weighed
                else None
            )
            windows_by_length = words.windows(int(max_length), tag_pattern(pos_pattern))
            yield chunk, pa.concat_batches(
                [
                    words.distinct_phrases(*windows, centroids)
                    for windows in windows_by_length
                ]
            )


class _TaggedWords:
    """POS-tagged words for a chunk of documents, stored as arrays with one entry per word position."""

    def __init__(self, lexicon: Lexicon, contexts: pa.ListArray):
        texts, context_doc_ids = arrow.unnest(contexts)
        self._words, context_lengths = arrow.split_words(texts)
        self._word_ids = self._words.indices.to_numpy()
        self._documents = np.repeat(context_doc_ids, context_lengths)
        self._context_ends = np.repeat(np.cumsum(context_lengths), context_lengths)
        tags, self._vector_of_word = lexicon.describe(self._words.dictionary)
        self._tags = tags.dictionary_encode().take(self._word_ids)
        self._ids_in_document = arrow.factorize_pairs(self._documents, self._word_ids)
        self._log_counts = np.log(np.bincount(self._ids_in_document[0]))[
            self._ids_in_document[0]
        ]

    def windows(
        self, max_length: int, pattern: TagPattern
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield the word positions, tags and pattern match flags for the sliding windows of each length.

        Includes all unigrams, but only those longer windows that match the pattern. Windows are extended one
        word at a time and pruned as soon as no extension of their tag sequence can match.
        """
        word_tag_ids = self._tags.indices.to_numpy()
        starts, tag_ids, tag_sequences = (
            np.arange(len(word_tag_ids)),
            np.zeros_like(word_tag_ids),
            pa.array([""]),
        )
        for length in range(1, max_length + 1):
            prefix_ids = tag_ids
            next_tag_ids = word_tag_ids[starts + length - 1]
            tag_ids, unique_indices = arrow.factorize_pairs(prefix_ids, next_tag_ids)
            parts = tag_sequences.take(
                prefix_ids[unique_indices]
            ), self._tags.dictionary.take(next_tag_ids[unique_indices])
            tag_sequences = pc.binary_join_element_wise(*parts, "")
            match_results = np.array(
                [pattern.verdict(tags) for tags in arrow.to_strings(tag_sequences)],
                bool,
            )
            matches, is_viable_prefix = (
                flags[tag_ids] for flags in match_results.reshape(-1, 2).T
            )

            output_mask = matches | (length == 1)
            tags = pa.DictionaryArray.from_arrays(tag_ids[output_mask], tag_sequences)
            yield starts[output_mask, None] + np.arange(length), tags, matches[
                output_mask
            ]
            can_extend = is_viable_prefix & (
                starts + length < self._context_ends[starts]
            )
            starts, tag_ids = starts[can_extend], tag_ids[can_extend]
            if not len(starts):
                break

    def distinct_phrases(
        self,
        positions: np.ndarray,
        tags: pa.Array,
        matches: np.ndarray,
        centroids: np.ndarray | None,
    ) -> pa.RecordBatch:
        """Count distinct n-grams of one length per ``document`` and score them against its centroid, if given."""
        length = positions.shape[1]
        phrase_ids, unique_indices = self._ids_in_document
        phrase_ids = phrase_ids[positions[:, 0]]
        for next_positions in positions.T[1:]:
            phrase_ids, unique_indices = arrow.factorize_pairs(
                phrase_ids, self._word_ids[next_positions]
            )
        positions = positions[unique_indices]
        doc_ids = self._documents[positions[:, 0]]
        word_ids = self._word_ids[positions]
        columns = {
            "document": doc_ids,
            "ngram_len": np.full(len(positions), length, np.int32),
            "ngram": arrow.join_words(self._words.dictionary, word_ids),
            "occurrences": np.bincount(phrase_ids),
            "matches_pattern": matches[unique_indices],
            "tags": tags.take(unique_indices).dictionary_decode(),
            "log_word_freq": self._log_counts[positions].sum(1),
        }
        if centroids is not None:
            vector_sums = self._vector_of_word.take(word_ids.T, axis=0).sum(
                0, dtype=np.float64
            )
            columns["contribution"] = np.einsum(
                "ij,ij->i", vector_sums, centroids.take(doc_ids, axis=0)
            ) / safe_row_norms(vector_sums)
        return pa.record_batch(columns)


def _extract_with_distinct_inference(
    documents: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    measures: Sequence[str],
) -> DataFrame:
    """Extract n-grams with an expensive model, running inference once per distinct well-formed phrase in the input."""
    inference_keys = ["language_code", "pos_pattern", "ngram"]
    setting_names = [
        name
        for name in ("max_length", "language_code", "pos_pattern")
        if name not in keys
    ]
    documents = documents.select(
        *keys, "text", *setting_columns(settings, *setting_names)
    )
    max_length = (
        settings.max_length
        if settings
        else documents.selectExpr("nvl(max(max_length), 1)").first()[0]
    )
    windows = ngrams.windows(
        ngrams.explode_contexts(documents, keys + setting_names),
        keys + setting_names,
        max_length,
    )
    windows = windows.where("ngram_len <= max_length").where(
        F.expr("ngram_len = 1") | is_wellformed("ngram")
    )
    counts = windows.groupBy(*keys, *setting_names, "ngram_len", "ngram").agg(
        F.count("*").alias("occurrences")
    )
    counts = materialize_as_table(counts)

    error_columns = []

    def track_error_column(df: DataFrame) -> DataFrame:
        error_columns.append(name := f"error_{len(error_columns)}")
        return df.withColumn(
            name, F.expr("error" if "error" in df.columns else "string(null)")
        ).drop("error")

    tagged = track_error_column(
        encoding.with_tags(
            counts.select(*inference_keys, "ngram_len").distinct(), "ngram", model
        )
    )
    tagged = tagged.where(
        f"matches_pattern OR ngram_len = 1 OR {error_columns[0]} IS NOT NULL"
    ).drop("ngram_len")
    if "contribution" not in measures:
        return join_skewed(counts, tagged, inference_keys).withColumn(
            "error", F.coalesce(*error_columns)
        )
    # Force sort-merge joins: vectors make both lookups far larger than Spark estimates, so avoid broadcasting them.
    joined = join_skewed(
        counts,
        track_error_column(encoding.with_vectors(tagged, "ngram", model)).hint("merge"),
        inference_keys,
    )
    joined = join_skewed(
        joined,
        track_error_column(encoding.compute_centroids(documents, keys, model)).hint(
            "merge"
        ),
        keys,
    )
    return joined.withColumns(
        {
            "contribution": dot("unit_vector", "centroid"),
            "error": F.coalesce(*error_columns),
        }
    )
