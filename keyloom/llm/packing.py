"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Run ``split_documents``, ``pack_pieces`` and ``assemble_sequences`` in that order. Only the histogram of piece lengths
is collected to the driver, which plans how often to use each combination of lengths (see ``length_patterns``). The
n-th piece of a given length is then assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.arrow import nest
from keyloom.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    iter_text_slices,
    stream_values,
    repartition_small_input,
    sanitize_text,
)
from keyloom.llm.length_patterns import Pattern, plan_patterns
from keyloom.llm.tokenizing import DocumentEncoder, pack
from keyloom.workspace import materialize_as_table

# Maximum number of length buckets. Larger capacities round lengths up, trading a little padding for a bounded plan.
MAX_SIZES = 1024


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("capacity must be at least 1")


def _encode_and_split(
    encoder: DocumentEncoder, capacity: int, texts: pa.Array
) -> Iterator[pa.ListArray]:
    for token_ids, token_counts in map(encoder.encode, iter_text_slices(texts)):
        piece_counts = -(-token_counts // capacity)
        ends = np.repeat(token_counts, piece_counts) + capacity * expand_ranges(
            1 - piece_counts, piece_counts
        )
        starts = np.maximum(ends - capacity, 0)
        pieces = pa.StructArray.from_arrays(
            [starts, pack(token_ids.astype("<u4"), ends - starts)], ["start", "ids"]
        )
        yield nest(pieces, piece_counts)


def split_documents(
    documents: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens, remainder first.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document), ``length`` and ``ids``
    (token ids as little-endian uint32 bytes).

    Null or empty text produces one piece containing only the end id. Duplicate rows and rows with duplicate or null
    ids are all processed. Other columns are ignored, and empty input produces empty output.
    """
    _check_capacity(capacity)
    split_texts = partial(
        _encode_and_split, DocumentEncoder(tokenizer_path, end_id), capacity
    )
    pieces = stream_values(
        documents.sparkSession,
        sanitize_text("text"),
        split_texts,
        "array<struct<start: bigint, ids: binary>>",
    )
    pieces_df = repartition_small_input(documents).select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "cut")
    )
    return pieces_df.selectExpr(
        "doc_id", "piece", "cut.start", "length(cut.ids) div 4 AS length", "cut.ids"
    )


class _SlotLayout:
    """Map a plan's slots, indexed by ascending size, to sequence ids. Repeats of a pattern get consecutive ids."""

    def __init__(self, plan: Counter[Pattern]):
        repeats = np.fromiter(plan.values(), np.int64)
        pattern_lengths = np.fromiter(map(len, plan), np.int64)
        size_order = np.argsort(
            [size for pattern in plan for size in pattern], kind="stable"
        )
        pattern_ids = np.repeat(np.arange(len(plan)), pattern_lengths)[size_order]
        self._first_slots = sizes_to_offsets(repeats[pattern_ids])
        self._first_sequences = sizes_to_offsets(repeats)[pattern_ids]

    def sequences(self, slots: pa.Array) -> Iterator[pa.Array]:
        run_indices = np.searchsorted(self._first_slots, slots, side="right") - 1
        yield pa.array(
            self._first_sequences[run_indices]
            + slots.to_numpy()
            - self._first_slots[run_indices]
        )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Sequences hold at most ``capacity`` tokens, and their ids are not consecutive. Rows whose length is null, below 1
    or above the capacity get nulls. Duplicate rows each get a slot, and rows of equal length are assigned in input
    order. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved regardless of name.

    Pieces are numbered within their input partitions to avoid skew on common lengths. Full pieces are not shuffled.
    """
    _check_capacity(capacity)
    bucket_width = -(-capacity // MAX_SIZES)
    full_size = capacity // bucket_width
    size = F.expr(
        f"if(length BETWEEN 1 AND {capacity}, (length + {bucket_width - 1}) div {bucket_width}, null) AS size"
    )
    # Row ids are consecutive within a partition. Materialize them so they stay stable across retries.
    id_columns = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    pieces_df = pieces.drop("sequence_id", "offset").select(
        size, F.struct("*").alias("row")
    )
    pieces_df = materialize_as_table(
        pieces_df.sortWithinPartitions("size").withColumns(id_columns),
        compression="zstd",
    )

    short_df = pieces_df.filter(f"size < {full_size}")
    counts_df = short_df.groupBy("size", "task").agg(
        F.count("*").alias("pieces"), F.max("number").alias("last")
    )
    histogram = np.zeros(full_size + 1, np.int64)
    for bucket, count in counts_df.groupBy("size").sum("pieces").collect():
        histogram[bucket] = count
    plan = plan_patterns(histogram)

    bucket_offset = F.get(
        F.from_json(F.lit(str(sizes_to_offsets(histogram).tolist())), "array<bigint>"),
        F.col("size").cast("int"),
    )
    last_slot = (
        bucket_offset
        + F.sum("pieces").over(Window.partitionBy("size").orderBy("task"))
        - 1
    )
    slot_offsets_df = counts_df.select(
        "size", "task", (last_slot - F.col("last")).alias("shift")
    )
    sequence_id = stream_values(
        pieces.sparkSession,
        F.expr("number + shift"),
        _SlotLayout(plan).sequences,
        "bigint",
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    packed_df = short_df.join(slot_offsets_df, ["size", "task"]).withColumn(
        "sequence_id", sequence_id
    )
    packed_df = packed_df.select(
        "row",
        "sequence_id",
        F.nvl(F.sum("row.length").over(preceding_window), F.lit(0)).alias("offset"),
    )

    assignment_exprs = (
        f"nvl2(size, number + {plan.total()}, null)",
        "nvl2(size, 0, null)",
    )
    full_or_invalid_df = pieces_df.filter(
        f"size >= {full_size} OR size IS NULL"
    ).selectExpr("row", *assignment_exprs)
    return packed_df.union(full_or_invalid_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    ids_expr = (
        "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids)) AS ids"
    )
    sequences_df = (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences_df.selectExpr(
        "sequence_id", "pieces.doc_id AS doc_ids", "pieces.length AS lengths", ids_expr
    )
