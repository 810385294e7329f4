"""Helpers for applying vectorized functions to texts in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyloom.functions.arrow import Batches, split_by_weight
from keyloom.session import ship_package

SLICE_BYTES = 8 << 20

# Spark's minimum scan split size. Inputs with fewer bytes than this per core leave cores idle.
_SMALLEST_SPLIT_BYTES = 4 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * _SMALLEST_SPLIT_BYTES
        else df
    )


def sanitize_text(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of about ``slice_bytes`` bytes without splitting any text."""
    chunks = split_by_weight(
        pa.record_batch({"text": texts}),
        pc.binary_length(texts).to_numpy(),
        slice_bytes,
    )
    return (chunk["text"].cast(pa.string()) for chunk in chunks)


def map_texts(
    spark: SparkSession,
    column: str,
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the texts in ``column`` as an Arrow UDF, in slices of about ``slice_bytes`` bytes.

    Nulls are passed as empty strings and invalid UTF-8 as U+FFFD; texts are never split. ``func`` is broadcast, so each
    Python worker loads it once and reuses its caches across tasks. The caller is responsible for bounding its size.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_func.value(chunk).cast(arrow_type)
            for chunk in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(sanitize_text(column))


def stream_values(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` as an iterator Arrow UDF that picks its own chunk sizes, for outputs far larger than the input.

    Spark pipelines chained UDFs of this kind in the same worker, so intermediate results are never fully materialized.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            chunk.cast(arrow_type)
            for batch in batches
            for chunk in broadcast_func.value(batch)
        )

    return F.arrow_udf(process_batches, spark_type)(values)


def sum_counters(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], n_counters: int
) -> np.ndarray:
    """Return the element-wise sum of the ``n_counters`` counters that ``count_fn`` computes for each batch."""

    def sum_partition(batches: Batches) -> Batches:
        totals = sum(
            (count_fn(batch) for batch in batches if batch.num_rows),
            np.zeros(n_counters, np.int64),
        )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"counter": nonzero_indices, "total": totals[nonzero_indices]}
        )

    ship_package(df.sparkSession)
    partial_sums = df.mapInArrow(sum_partition, "counter bigint, total bigint")
    aggregated = (
        partial_sums.groupBy("counter").agg(F.sum("total").alias("total")).toArrow()
    )
    counters = np.zeros(n_counters, np.int64)
    counters[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    return counters


def to_byte_buffers(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer, and each value's start offset followed by the final end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from data and offset buffers. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of integers. Empty runs sum to 0."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
