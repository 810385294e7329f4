"""Extract and count the words and word n-grams in documents, before any filtering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.text import normalize_for_counting, lines, words
from keyloom.operators.groups import by_group_size, collect_sorted, spread

# A corpus up to this size is counted in a single task, which shuffles its texts instead of its far more numerous n-grams.
MAX_GATHERED_BYTES = 2 << 20
TEXT_BYTES = "sum(nvl(octet_length(text), 0) + 32)"

# Approximate limit on text per task for these small corpora. Each is a single row, and Spark sends Python thousands of
# rows per batch, so without this limit a worker's memory usage would grow with the input.
TASK_BYTES = 8 << 20

# Approximate text size counted per chunk, and the number of windows materialized as strings per batch.
_SLICE_BYTES = 512 << 10
_MATERIALIZED_WINDOWS = 50_000


def word_counts(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``freq`` of every ``word`` in ``text`` per group of documents. Supports streaming input."""
    tokens = documents.select(
        *keys, F.explode(words(normalize_for_counting("text"))).alias("word")
    )
    return tokens.groupBy(*keys, "word").agg(F.count("*").alias("freq"))


def explode_contexts(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Explode each document into one row per ``context``, with URLs removed."""
    return documents.select(
        *keys, F.explode(lines(normalize_for_counting("text"))).alias("context")
    )


def window_sizes(contexts: DataFrame, keys: list[str], max_length: int) -> DataFrame:
    """Return one row per context and ``ngram_len`` that fits in it, with its ``words`` and number of ``windows``."""
    lengths = f"explode(if(size(words) > 0, sequence(1, least(size(words), {max_length})), null)) AS ngram_len"
    with_lengths = contexts.select(*keys, words("context").alias("words")).selectExpr(
        "*", lengths
    )
    return with_lengths.selectExpr("*", "size(words) - ngram_len + 1 AS windows")


def windows(contexts: DataFrame, keys: list[str], max_length: int) -> DataFrame:
    """Return ``ngram_len`` and ``ngram`` for every sliding window of 1 to ``max_length`` words in a context."""
    starts = window_sizes(contexts, keys, max_length).selectExpr(
        "*", "explode(sequence(1, windows)) AS start"
    )
    # Wrapping the string in a generator builds it only once. A plain column would be recomputed in every filter on it.
    return starts.selectExpr(
        *keys,
        "ngram_len",
        "explode(array(concat_ws(' ', slice(words, start, ngram_len)))) ngram",
    )


def window_counts(documents: DataFrame, keys: list[str], max_length: int) -> DataFrame:
    """Return ``ngram_len``, ``ngram`` and ``freq`` for each distinct n-gram in ``text`` per group of documents."""

    def count_distributed(rows: DataFrame) -> DataFrame:
        ngrams = windows(explode_contexts(spread(rows), keys), keys, max_length)
        return ngrams.groupBy(*keys, "ngram_len", "ngram").agg(
            F.count("*").alias("freq")
        )

    def count_batch(batch: pa.RecordBatch) -> arrow.Batches:
        contexts, row_indices = arrow.unnest(batch["contexts"])
        row_bytes = np.bincount(
            row_indices, pc.binary_length(contexts).to_numpy(), len(batch)
        )
        for chunk in arrow.split_by_weight(batch, row_bytes, _SLICE_BYTES):
            yield from _count_windows(chunk, keys, max_length)

    def count_locally(rows: DataFrame) -> DataFrame:
        texts = collect_sorted(rows.select(*keys, "text"), keys, F.col("text"), "texts")
        contexts = F.flatten(
            F.transform("texts", lambda text: lines(normalize_for_counting(text)))
        ).alias("contexts")
        schema = arrow.extend_schema(
            rows, keys, "ngram_len int, ngram string, freq bigint"
        )
        return arrow.map_batches(texts.select(*keys, contexts), count_batch, schema)

    return by_group_size(
        documents,
        keys,
        TEXT_BYTES,
        MAX_GATHERED_BYTES,
        count_locally,
        count_distributed,
        TASK_BYTES,
    )


def _count_windows(
    batch: pa.RecordBatch, keys: list[str], max_length: int
) -> arrow.Batches:
    """Count the n-grams in each row's ``contexts``. An n-gram's id is derived from its prefix's id and last word."""
    contexts, row_indices = arrow.unnest(batch["contexts"])
    tokens, sizes = arrow.split_words(contexts)
    word_ids = tokens.indices.to_numpy()
    row_indices = np.repeat(row_indices, sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.arange(len(word_ids))
    ngram_ids = row_indices
    ngram_stats = []
    for length in range(1, min(max_length, sizes.max(initial=0)) + 1):
        in_bounds = starts + length <= ends[starts]
        starts = starts[in_bounds]
        ngram_ids, unique_indices = arrow.factorize_pairs(
            ngram_ids[in_bounds], word_ids[starts + length - 1]
        )
        ngram_stats.append(
            np.stack(
                [
                    starts[unique_indices],
                    np.full(len(unique_indices), length),
                    np.bincount(ngram_ids),
                ]
            )
        )
    if not ngram_stats:
        return
    # Sort by start position so that n-grams beginning at the same word are adjacent and compress well when written.
    ngram_stats = np.hstack(ngram_stats)
    order = np.argsort(ngram_stats[0], kind="stable")
    for offset in range(0, len(order), _MATERIALIZED_WINDOWS):
        starts, lengths, freq = ngram_stats[
            :, order[offset : offset + _MATERIALIZED_WINDOWS]
        ]
        token_indices = np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        ngrams = pc.binary_join(
            arrow.nest(tokens.dictionary.take(word_ids[token_indices]), lengths), " "
        )
        columns = {"ngram_len": lengths.astype(np.int32), "ngram": ngrams, "freq": freq}
        yield arrow.extend_batch(batch, keys, row_indices[starts], **columns)
