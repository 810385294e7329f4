"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyloom.functions.arrow import nest
from keyloom.llm.batches import (
    expand_ranges,
    map_texts,
    sizes_to_offsets,
    repartition_small_input,
)
from keyloom.llm.components import connected_components
from keyloom.llm.decisions import join_selected_documents, row_key
from keyloom.llm.hamming import near_links
from keyloom.llm.words import split_words
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SLICE_BYTES = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _hash_shingles(
    texts: pa.StringArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes in input order and the shingle count per text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    # Join all words with single spaces so that every shingle is a slice of one buffer.
    buffer = pc.binary_join(nest(words, [len(words)]), " ").cast(pa.binary())[0].as_py()
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - widths + (word_counts > 0)
    start_idx = expand_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    spans = map(
        slice,
        memoryview(offsets[start_idx]),
        memoryview(offsets[start_idx + np.repeat(widths, shingle_counts)] - 1),
    )
    hashes = map(xxh64_intdigest, map(buffer.__getitem__, spans), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(start_idx)), shingle_counts


def fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
        )
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_duplicate_groups(
    documents: DataFrame, key_col: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return a materialized table of each document's ``key_col``, ``fingerprint`` and numeric ``group`` id."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = map_texts(
        documents.sparkSession, "text", fingerprint_fn, "bigint", _SLICE_BYTES
    ).alias("fingerprint")
    fingerprinted = materialize_as_table(
        repartition_small_input(documents).select(key_col, fingerprint)
    )
    # Deduplicate fingerprints so that each is searched only once, however many documents share it.
    distinct = materialize_as_table(fingerprinted.select("fingerprint").distinct())
    components = connected_components(
        near_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = join_skewed(fingerprinted, components, ["fingerprint"], "left")
    return materialize_as_table(
        joined.withColumn("group", F.coalesce("component", "fingerprint")).drop(
            "component"
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each ``doc_id``, ``text`` row.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces; a shorter text is a single
    shingle. Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest ``doc_id`` in the connected component.

    Texts are never truncated. A null, empty or blank text has fingerprint zero and is matched like any other.
    Duplicate rows and ids are preserved. Null ids are ignored when choosing ``component_id``, so it is null only if
    every id in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _assign_duplicate_groups(
        documents, F.col("doc_id"), shingle_words, max_distance
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")
    )
    joined = join_skewed(grouped, group_stats.filter("members > 1"), ["group"], "left")
    return joined.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(smallest, doc_id) AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties between distinct rows are broken by a hash of
    their values, and exact duplicates are reduced to one row.
    """
    grouped = _assign_duplicate_groups(
        documents, row_key(documents), shingle_words, max_distance
    )
    key_counts = grouped.groupBy("group", "key").agg(F.count("*").alias("occurrences"))
    min_key = F.min(
        F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key", "occurrences")
    ).alias("first")
    selected_keys = (
        key_counts.groupBy("group")
        .agg(min_key)
        .select("first.key", "first.occurrences")
    )
    return join_selected_documents(documents, selected_keys).select("row.*")
