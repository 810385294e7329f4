"""Helpers for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.session import ship_package

Batches = Iterator[pa.RecordBatch]


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Batches], schema: StructType
) -> DataFrame:
    """Apply ``step`` to each non-empty batch independently using ``mapInArrow``."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            if batch.num_rows:
                yield from step(batch)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    step: Callable[[pa.RecordBatch], Batches],
    schema: StructType,
) -> DataFrame:
    """Group by ``keys`` and apply ``step`` to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        batches = step(group.combine_chunks().to_batches()[0])
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    ship_package(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def map_small_groups(
    rows: DataFrame,
    keys: list[str],
    step: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: StructType,
) -> DataFrame:
    """Call ``step`` with batches of complete groups and each row's group id. The caller must bound the group size."""

    def get_group_ids(batch: pa.RecordBatch) -> np.ndarray:
        key_diffs = [
            np.diff(
                batch[name].dictionary_encode("encode").indices.to_numpy(), prepend=0
            )
            for name in keys
        ]
        return np.cumsum(np.any(key_diffs, axis=0))

    def process_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in filter(len, batches):
            group_ids = get_group_ids(batch)
            last_group_start = np.searchsorted(group_ids, group_ids[-1])
            if last_group_start or (
                buffer
                and not buffer[-1][-1:].select(keys).equals(batch[:1].select(keys))
            ):
                yield from step(
                    merged := pa.concat_batches([*buffer, batch[:last_group_start]]),
                    get_group_ids(merged),
                )
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from step(merged := pa.concat_batches(buffer), get_group_ids(merged))

    ship_package(rows.sparkSession)
    return (
        rows.repartition(*keys)
        .sortWithinPartitions(F.xxhash64(*keys), *keys)
        .mapInArrow(process_partition, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    step: Callable[[pa.RecordBatch, pa.RecordBatch], Batches],
    schema: StructType,
) -> DataFrame:
    """Apply ``step`` to each cogroup whose key exists on both sides. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        input_batches = (
            table.combine_chunks().to_batches()[0] for table in (left_rows, right_rows)
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in step(*input_batches)], arrow_schema
        )

    ship_package(left.sparkSession)
    # Assign new column ids to avoid ambiguous references when both sides derive from the same DataFrame.
    left_groups, right_groups = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(process_cogroup, schema)


def extend_schema(
    rows: DataFrame, keep_cols: list[str], new_cols_ddl: str
) -> StructType:
    """Build a schema from ``keep_cols`` of ``rows``, followed by the columns declared in ``new_cols_ddl``."""
    return StructType(
        [rows.schema[name] for name in keep_cols]
        + StructType.fromDDL(new_cols_ddl).fields
    )


def extend_batch(
    batch: pa.RecordBatch, keep_cols: list[str], rows: np.ndarray | None, **new_cols
) -> pa.RecordBatch:
    """Select ``keep_cols`` at the row indices in ``rows`` (all rows if None) and append ``new_cols``."""
    columns = {
        name: batch[name] if rows is None else batch[name].take(rows)
        for name in keep_cols
    }
    return pa.record_batch({**columns, **new_cols})


def split_by_weight(batch: pa.RecordBatch, weights: np.ndarray, limit: int) -> Batches:
    """Yield consecutive slices with a total weight of about ``limit`` each, to bound memory usage."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // limit, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def unnest(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), list_sizes(lists))


def nest(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Convert a string array to a Python list. Several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on whitespace and return the dictionary-encoded words in order, plus the word count of each text."""
    # Trim first: Arrow's splitter reads past the end of a text with trailing whitespace, and misses that split if the
    # bytes there are not valid UTF-8.
    words, text_indices = unnest(
        pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts.cast(pa.string())))
    )
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty).dictionary_encode(), np.bincount(
        text_indices[non_empty], minlength=len(texts)
    )


def join_words(vocabulary: pa.Array, word_ids: np.ndarray) -> pa.Array:
    """Decode each row of word ids into a space-separated phrase."""
    return pc.binary_join_element_wise(
        *(vocabulary.take(column) for column in word_ids.T), " "
    )


def factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode pairs of 32-bit integers. Return each pair's id and the index of one occurrence per id."""
    encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
    ids = encoded.indices.to_numpy()
    occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
    occurrence_indices[ids] = np.arange(len(ids))
    return ids, occurrence_indices


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return nest(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
