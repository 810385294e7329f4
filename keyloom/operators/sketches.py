"""Sketches of word n-grams whose size is independent of n-gram cardinality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.text import words
from keyloom.operators.groups import join_skewed
from keyloom.session import ship_package
from keyloom.workspace import materialize

# A sketch of 2^14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_ngrams(contexts: DataFrame, keys: list[str], max_length: int) -> DataFrame:
    """Return the exact ``windows`` count and a HyperLogLog ``distinct_estimate`` per group and ``ngram_len``.

    No n-gram strings are built. Each word position becomes one row with the hashes of the windows that start there.
    """
    lengths = range(1, max_length + 1)
    hashed = contexts.select(
        *keys,
        F.transform(words("context"), lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window_hashes = (
        f"if(at + {n} <= size(hashes), xxhash64({', '.join(f'hashes[at + {i}]' for i in range(n))}), null) AS h{n}"
        for n in lengths
    )
    windows = hashed.selectExpr(
        "*", "posexplode_outer(hashes) AS (at, first)"
    ).selectExpr(*keys, *window_hashes)
    summaries = ", ".join(
        f"struct({n} AS ngram_len, count(h{n}) AS windows, hll_sketch_agg(h{n}, {_REGISTER_BITS}) AS sketch)"
        for n in lengths
    )
    sketches = windows.groupBy(*keys).agg(F.expr(f"array({summaries}) AS by_length"))
    estimate = (
        "least(greatest(hll_sketch_estimate(sketch), 1), windows) AS distinct_estimate"
    )
    by_length = sketches.selectExpr(*keys, "inline(by_length)").filter("windows > 0")
    return by_length.selectExpr(*keys, "ngram_len", "windows", estimate)


def _decrement_to_capacity(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Decrement all counts by the same amount so that at most ``capacity`` remain positive."""
    return (
        counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        if len(counts) > capacity
        else counts
    )


def _count_windows(
    contexts: pa.Array, max_length: int, capacity: int
) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield each n-gram length with its window count and counters. Strings are built only for retained n-grams."""
    encoded_words, sizes = arrow.split_words(contexts)
    word_ids = encoded_words.indices.to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.arange(len(word_ids))
    ngram_ids = np.zeros(len(word_ids), np.int32)
    for length in range(1, min(max_length, sizes.max(initial=0)) + 1):
        in_bounds = starts + length <= ends[starts]
        starts = starts[in_bounds]
        ngram_ids, example_indices = arrow.factorize_pairs(
            ngram_ids[in_bounds], word_ids[starts + length - 1]
        )
        counts = _decrement_to_capacity(np.bincount(ngram_ids), capacity)
        retained_ngrams = arrow.join_words(
            encoded_words.dictionary,
            word_ids[starts[example_indices[counts > 0], None] + np.arange(length)],
        )
        yield length, len(starts), pa.table(
            {"ngram": retained_ngrams, "count": counts[counts > 0]}
        )


def frequent_ngrams(contexts: DataFrame, max_length: int, capacity: int) -> DataFrame:
    """Return the Misra-Gries heavy hitters for each ``ngram_len``, with ``freq_estimate`` and ``windows``.

    Estimates undercount by less than windows / capacity, and an n-gram is reported if its estimate reaches that
    threshold. Every n-gram whose true count is at least twice the threshold is therefore reported, and none
    below the threshold is. Each task emits at most ``capacity`` counters per length.
    """

    def summarize_partition(batches: arrow.Batches) -> arrow.Batches:
        counters, window_counts = {}, {}
        for batch in batches:
            for length, num_windows, batch_counters in _count_windows(
                batch["context"], max_length, capacity
            ):
                combined = pa.concat_tables(
                    [counters.get(length, batch_counters.slice(0, 0)), batch_counters]
                )
                sums = combined.group_by("ngram", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                counts = _decrement_to_capacity(sums["count_sum"].to_numpy(), capacity)
                counters[length] = pa.table(
                    {"ngram": sums["ngram"], "count": counts}
                ).filter(counts > 0)
                window_counts[length] = window_counts.get(length, 0) + num_windows
        for length, summary in counters.items():
            # A sentinel row with a null n-gram holds the exact window count.
            rows = pa.concat_tables(
                [
                    summary,
                    pa.table([[None], [window_counts[length]]], schema=summary.schema),
                ]
            )
            yield from rows.append_column(
                "ngram_len", [np.full(len(rows), length, np.int32)]
            ).to_batches()

    ship_package(contexts.sparkSession)
    summaries = contexts.select("context").mapInArrow(
        summarize_partition, "ngram string, count bigint, ngram_len int"
    )
    merged = materialize(
        summaries.groupBy("ngram_len", "ngram").agg(
            F.sum("count").alias("freq_estimate")
        )
    )
    totals = merged.filter("ngram IS NULL").selectExpr(
        "ngram_len", "freq_estimate AS windows"
    )
    estimates = join_skewed(merged.filter("ngram IS NOT NULL"), totals, ["ngram_len"])
    return estimates.filter(f"freq_estimate * {capacity} >= windows")
