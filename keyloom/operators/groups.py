"""Skew-tolerant ranking and joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName
from keyloom.workspace import materialize, materialize_as_table

# Maximum rows of one group to sort in a single task.
MAX_SORTED_ROWS = 100_000

# Maximum number of large-group keys to broadcast. Above this, the keys are materialized as a table and joined.
MAX_LISTED_GROUPS = 10_000

# Bytes per input split, and target bytes per partition when repartitioning a small input for compute-heavy work.
_SPLIT_BYTES = 128 << 20
_REPARTITION_BYTES = 8 << 20

_Transform = Callable[[DataFrame], DataFrame]


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def has_split_per_core(rows: DataFrame) -> bool:
    """Return whether the estimated input size provides at least one split per core."""
    return (
        _estimated_bytes(rows)
        >= rows.sparkSession.sparkContext.defaultParallelism * _SPLIT_BYTES
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores for a compute-heavy step. Larger inputs are not shuffled."""
    if has_split_per_core(rows):
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        cores * max(1, math.ceil(_estimated_bytes(rows) / (cores * _REPARTITION_BYTES)))
    )


def target_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for compute-heavy stages."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )


def repartition_for_compute(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition rows that are expensive to process relative to their size by their unique ``keys``.

    The explicit partition count prevents adaptive query execution (AQE) from coalescing the partitions.
    """
    return rows.repartition(target_partition_count(rows.sparkSession), *keys)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets AQE split the skewed keys in ``rows`` across tasks.

    Spark only splits a skewed partition if neither of the join's shuffles is shared, which is not the case
    when an aggregation on the same keys directly precedes or follows it. Adding the keys' hash as a join key
    gives the join its own shuffles, and lets its sorts compare numbers rather than long strings.
    """
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_texts(
    texts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``texts`` to a narrow ``lookup``, broadcasting it if its estimated or materialized size is small enough.

    Otherwise force a sort-merge join: text can compress so well that Spark would mistake a large table for a small one.
    """
    broadcast_threshold = (
        texts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        _estimated_bytes(lookup) <= broadcast_threshold
        or _estimated_bytes(lookup := materialize_as_table(lookup))
        <= broadcast_threshold
    ):
        return texts.join(F.broadcast(lookup), keys, how)
    return join_skewed(texts.hint("merge"), lookup, keys, how)


def join_asof_forward(
    rows: DataFrame, lookup: DataFrame, keys: list[str], column: str
) -> DataFrame:
    """Forward as-of join: replace each row's int ``column`` with the next higher value for its key in ``lookup``.

    Unmatched rows are dropped. Values from both sides are bucketed by range and scanned once in descending order, so
    the work is linear. For any key, a task handles at most one bucket of values or one row per bucket.
    """
    values = rows.selectExpr(*keys, column, "null AS _offer").union(
        lookup.select(*keys, column, column)
    )
    values = values.groupBy(*keys, column).agg(F.max("_offer").alias("_offer"))
    values = values.withColumn("_span", F.floor(F.col(column) / MAX_SORTED_ROWS))
    bucket_keys = [*keys, "_span"]

    def find_next_value(partition_keys: list[str], order_column: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(F.desc(order_column))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("_offer").over(window)

    bucket_minimums = values.groupBy(*bucket_keys).agg(F.min("_offer").alias("_offer"))
    next_bucket_values = bucket_minimums.select(
        *bucket_keys, find_next_value(keys, "_span").alias("_beyond")
    )
    candidates = values.withColumn(
        "_within", find_next_value(bucket_keys, column)
    ).join(next_bucket_values, bucket_keys)
    next_values = candidates.selectExpr(
        *keys, column, "nvl(_within, _beyond) AS _next"
    ).dropna(subset="_next")
    return (
        join_skewed(rows, next_values, [*keys, column])
        .withColumn(column, F.col("_next"))
        .drop("_next")
    )


def large_groups(rows: DataFrame, keys: list[str], is_large: str) -> DataFrame | None:
    """Return the keys of the groups that satisfy the aggregate condition ``is_large``, or None if there are none."""
    large_keys = (
        rows.groupBy(*keys)
        .agg(F.expr(f"{is_large} AS is_large"))
        .filter("is_large")
        .drop("is_large")
    )
    collected = large_keys.limit(MAX_LISTED_GROUPS + 1).toArrow()
    if len(collected) > MAX_LISTED_GROUPS:
        return materialize_as_table(large_keys)
    return (
        F.broadcast(rows.sparkSession.createDataFrame(collected, large_keys.schema))
        if len(collected)
        else None
    )


def split_groups(rows: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (unmatched, matched) by whether their keys appear in ``groups``."""
    keys = groups.columns
    return join_skewed(rows, groups, keys, "left_anti"), join_skewed(
        rows, groups, keys, "left_semi"
    )


def _measure_groups(
    rows: DataFrame, keys: list[str], size: str, limit: int
) -> tuple[int, DataFrame | None]:
    """Return the total ``size`` of all groups and the keys of those above ``limit``, usually in a single scan."""
    sizes = (
        rows.groupBy(*keys)
        .agg(F.expr(f"nvl({size}, 0) AS _size"))
        .withColumn("_is_large", F.col("_size") > limit)
    )
    masked_keys = (F.when(F.col("_is_large"), F.col(name)).alias(name) for name in keys)
    size_totals = sizes.groupBy("_is_large", *masked_keys).agg(
        F.sum("_size").alias("_size")
    )
    if (
        len(collected := size_totals.limit(MAX_LISTED_GROUPS + 1).toArrow())
        > MAX_LISTED_GROUPS
    ):
        return rows.selectExpr(size).first()[0], large_groups(
            rows, keys, f"{size} > {limit}"
        )
    total_size = sum(collected["_size"].to_pylist())
    large_keys = collected.filter(collected["_is_large"]).select(keys).combine_chunks()
    schema = size_totals.select(*keys).schema
    return total_size, (
        F.broadcast(rows.sparkSession.createDataFrame(large_keys, schema))
        if len(large_keys)
        else None
    )


def by_group_size(
    rows: DataFrame,
    keys: list[str],
    size: str,
    limit: int,
    of_small: _Transform,
    of_any: _Transform,
    task_size: int | None = None,
) -> DataFrame:
    """Apply ``of_small`` to groups whose aggregate ``size`` is at most ``limit``, and ``of_any`` to the rest.

    Both must return the same rows for a group. ``of_small`` may process a group in one task to avoid shuffles. If the
    entire input is within the limit there is no benefit, so it goes to ``of_any`` and stays distributed.

    If ``task_size`` is set, small groups are repartitioned by key so that each task gets roughly that much at most.
    """
    total_size, large_keys = _measure_groups(rows, keys, size, limit)
    if total_size <= limit:
        return of_any(rows)
    small_df, large_df = (
        (rows, None) if large_keys is None else split_groups(rows, large_keys)
    )
    if task_size:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            target_partition_count(rows.sparkSession),
            cores * math.ceil(total_size / (cores * task_size)),
        )
        small_df = small_df.repartition(num_partitions, *keys)
    return (
        of_small(small_df)
        if large_keys is None
        else of_any(large_df).unionByName(of_small(small_df))
    )


def collect_sorted(
    rows: DataFrame, keys: list[str], item: Column, output_column: str
) -> DataFrame:
    """Collect each group's items into a sorted array. Intended for groups repartitioned by ``by_group_size``."""
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(item)).alias(output_column)
    )


def rank_within(
    rows: DataFrame,
    keys: list[str],
    order_by: list[ColumnOrName],
    rank_column: str,
    size_column: str | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group as ``rank_column``, and optionally the group size as ``size_column``.

    Small groups use a single window. Large groups are range-partitioned on the sort order and numbered
    in parallel, with each range offset by the row count of the preceding ranges.
    """
    size_alias = size_column or "_size"
    large_keys = large_groups(rows, keys, f"count(*) > {MAX_SORTED_ROWS}")
    small_df, large_df = (
        (rows, None) if large_keys is None else split_groups(rows, large_keys)
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = small_df.withColumns(
        {
            rank_column: F.row_number().over(window).cast("bigint"),
            size_alias: F.count("*").over(unbounded_window),
        }
    )
    if large_df is not None:
        ranked = ranked.unionByName(
            _rank_by_ranges(large_df, keys, order_by, rank_column, size_alias)
        )
    return ranked.drop("_size")


def _rank_by_ranges(
    rows: DataFrame,
    keys: list[str],
    order_by: list[ColumnOrName],
    rank_column: str,
    size: str,
) -> DataFrame:
    # The row ID lets range boundaries split ties. IDs and ranges are materialized to stay stable across task retries.
    rows_with_ids = materialize(
        rows.withColumn("_row", F.monotonically_increasing_id())
    )
    sorted_df = rows_with_ids.repartitionByRange(
        *keys, *order_by, "_row"
    ).sortWithinPartitions(*keys, *order_by)
    # The new IDs are consecutive within a partition, so a rank is the ID plus an offset per group and partition.
    position_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    ranges = materialize(sorted_df.withColumns(position_columns))
    range_stats = ranges.groupBy(*keys, "_range").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    window = Window.partitionBy(*keys)
    offset = F.sum("rows").over(window.orderBy("_range")) - F.col("last_row")
    offsets = range_stats.select(
        *keys, "_range", offset.alias("_shift"), F.sum("rows").over(window).alias(size)
    )
    joined = ranges.join(materialize_as_table(offsets), [*keys, "_range"], "left")
    return joined.withColumn(rank_column, F.expr("_row + _shift")).drop(
        "_range", "_row", "_shift"
    )


def window_group_limit(spark: SparkSession) -> int:
    """Return the largest per-group row limit that Spark pushes down before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_per_group(
    rows: DataFrame,
    keys: list[str],
    order_by: list[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based int row number in ``rank_column``.

    Up to the window group limit threshold, Spark keeps only each task's top rows before the shuffle, which
    reduces skew from hot keys. Higher limits fall back to range-partitioned ranking.
    """
    if limit <= window_group_limit(rows.sparkSession):
        ranked = rows.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_column) <= limit)
    ranked = rank_within(rows, keys, order_by, rank_column).filter(
        F.col(rank_column) <= limit
    )
    return ranked.withColumn(rank_column, F.col(rank_column).cast("int"))
