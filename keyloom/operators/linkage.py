"""Distributed average-linkage clustering for groups too large for one task. Merges match the sequential algorithm.

Merging two clusters never brings them closer to a third. Reciprocal nearest neighbours are therefore guaranteed to
merge eventually, and all such pairs can be merged in parallel (Sumengen et al., 2021). For the same reason, a cluster
with no neighbour below the threshold is final and is dropped from the search.

Each round compares the remaining clusters in tiles of bounded size, which emit only their closest pairs. A cluster
whose nearest neighbour hasn't merged caches it in ``known``; the others are called open. Two clusters that both have a
cached neighbour aren't compared again, so a round with few merges is cheap. A group's last few clusters are merged in
a single task to avoid running a Spark job per step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions import arrow, graphs
from keyloom.functions.common import DECIMALS
from keyloom.functions.vectors import distances, single_precision_margin
from keyloom.operators.groups import (
    repartition_for_compute,
    target_partition_count,
    join_skewed,
)
from keyloom.workspace import materialize_as_table

# A point is a vector weighted by the number of members it represents. These limit the points merged in a single task,
# the points on one side of a tile, and the points per cluster shard (which stay together in one block).
MAX_LOCAL_POINTS = 4096
BLOCK_POINTS = 16_384
SHARD_POINTS = 512

# Every point is replicated once per block. So when there are enough tiles for all cores, a block of low-dimensional
# vectors may grow by up to this factor, provided it stays within the byte size of a block with the given dimensions.
_MAX_BLOCK_GROWTH, _BLOCK_DIMENSIONS = 4, 128

# Up to this many clusters are merged in one task regardless of point count: tiles compute their mean distance matrix.
MAX_LAST_CLUSTERS = 1024

# Side length of the square sub-tiles used to prefilter a tile, sized to fit in the CPU cache.
_SCREEN_SIDE = 512

_MERGE_SCHEMA = "member int, parent int, distance double, branch_size bigint"
_PAIR_SCHEMA = "low int, low_size bigint, high int, high_size bigint, mean double"
_NEIGHBOUR_TYPE = "struct<nearest int, nearest_size bigint, gap double>"


def _max_cosine_per_strip(
    left: np.ndarray, right: np.ndarray, upper_triangle: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's maximum cosine similarity per strip of columns, and vice versa, in single precision."""
    left, right = left.astype(np.float32), right.astype(np.float32)
    row_starts, column_starts = (
        range(0, len(side), _SCREEN_SIDE) for side in (left, right)
    )
    row_maxima = np.full((len(column_starts), len(left)), -np.inf, np.float32)
    column_maxima = np.full((len(row_starts), len(right)), -np.inf, np.float32)
    buffer = np.empty((_SCREEN_SIDE, _SCREEN_SIDE), np.float32)
    for row_start, column_start in product(row_starts, column_starts):
        if upper_triangle and column_start < row_start:
            continue
        rows = slice(row_start, row_start + _SCREEN_SIDE)
        columns = slice(column_start, column_start + _SCREEN_SIDE)
        cosines = np.matmul(
            left[rows],
            right[columns].T,
            out=buffer[: len(left) - row_start, : len(right) - column_start],
        )
        if upper_triangle and column_start == row_start:
            cosines[np.tri(len(cosines), dtype=bool)] = -np.inf
        cosines.max(1, out=row_maxima[column_start // _SCREEN_SIDE, rows])
        cosines.max(0, out=column_maxima[row_start // _SCREEN_SIDE, columns])
    return row_maxima, column_maxima


def _candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    maxima: np.ndarray,
    is_excluded: np.ufunc | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, columns, distances) for pairs near each row's maximum cosine, skipping strips that fall short."""
    margin = single_precision_margin(left)
    thresholds = np.maximum(maxima.max(0) - margin, -2)
    for strip, strip_maxima in enumerate(maxima):
        candidate_rows = np.flatnonzero(strip_maxima >= thresholds)
        right_idx = np.arange(
            strip * _SCREEN_SIDE, min((strip + 1) * _SCREEN_SIDE, len(right))
        )
        for offset in range(0, len(candidate_rows), _SCREEN_SIDE):
            left_idx = candidate_rows[offset : offset + _SCREEN_SIDE]
            cosines = left[left_idx] @ right[right_idx].T
            if is_excluded:
                cosines[is_excluded(left_idx[:, None], right_idx)] = -np.inf
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= cosines.max(1, keepdims=True) - margin),
                len(right_idx),
            )
            yield left_idx[rows], right_idx[columns], 1 - cosines[rows, columns]


class _ClusterBlock:
    """The points of one block, sorted by cluster. ``is_split`` marks clusters that also have points in other blocks."""

    def __init__(self, points: pa.RecordBatch):
        points = points.sort_by([("cluster", "ascending"), ("point", "ascending")])
        self.ids, self._starts = np.unique(
            points["cluster"].to_numpy(), return_index=True
        )
        weights = points["weight"].to_numpy()
        sizes = points["size"].to_numpy()
        self.sizes = sizes[self._starts]
        self._shares = weights / sizes
        self.is_split = np.add.reduceat(weights, self._starts) < self.sizes
        self.are_points = bool((self._shares == 1).all())
        self._vectors = np.asfortranarray(arrow.to_matrix(points["vector"]))

    def close_cosines(
        self, other: _ClusterBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, columns, cosine distances) for candidate point pairs, including each row's and column's closest.

        A single-precision pass with an error margin prunes nearly all pairs. The rest are computed in full precision.
        """
        left = np.ascontiguousarray(self._vectors)
        right = np.ascontiguousarray(other._vectors)
        is_same_block = self is other
        row_maxima, column_maxima = _max_cosine_per_strip(left, right, is_same_block)
        yield from _candidate_pairs(
            left, right, row_maxima, np.greater_equal if is_same_block else None
        )
        for columns, rows, means in _candidate_pairs(
            right, left, column_maxima, np.less_equal if is_same_block else None
        ):
            yield rows, columns, means

    def means(
        self, other: _ClusterBlock, metric: str
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of this block's clusters with their mean distances to ``other`` (partial for split clusters)."""
        bounds = np.append(self._starts, len(self._shares))
        step = -(-graphs.MATRIX_CELLS // len(other._shares))
        chunk_starts = np.flatnonzero(np.diff(self._starts // step, prepend=-1))
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(self.ids)]):
            chunk = slice(bounds[start], bounds[stop])
            means = distances(self._vectors[chunk], metric, other._vectors)
            if (self._shares[chunk] < 1).any():
                means = np.add.reduceat(
                    means * self._shares[chunk, None],
                    self._starts[start:stop] - chunk.start,
                )
            if (other._shares < 1).any():
                means = np.add.reduceat(means * other._shares, other._starts, axis=1)
            yield slice(start, stop), means


def _update_nearest(
    nearest: np.ndarray,
    min_dists: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    dists: np.ndarray,
) -> None:
    """Update ``nearest`` and ``min_dists`` in place from new candidate pairs. Ties go to the lowest index."""
    nearest[sources[dists < min_dists[sources]]] = np.iinfo(nearest.dtype).max
    np.minimum.at(min_dists, sources, dists)
    is_min = dists == min_dists[sources]
    np.minimum.at(nearest, sources[is_min], targets[is_min])


def _closest_pairs(
    left: _ClusterBlock,
    right: _ClusterBlock,
    metric: str,
    limit: float,
    every_pair: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield distinct (rows, columns, means) for a tile's nearest-neighbour candidates, or all pairs if ``every_pair``.

    Pairs involving a split cluster are always emitted, because their partial means must be summed across tiles.
    """
    row_dists = np.full(len(left.ids), np.inf)
    column_dists = np.full(len(right.ids), np.inf)
    row_nearest = np.zeros(len(left.ids), int)
    column_nearest = np.zeros(len(right.ids), int)
    if metric == "cosine" and left.are_points and right.are_points and not every_pair:
        for rows, columns, means in left.close_cosines(right):
            _update_nearest(
                row_nearest, row_dists, rows, columns, dists := means.round(DECIMALS)
            )
            _update_nearest(column_nearest, column_dists, columns, rows, dists)
    else:
        for chunk, means in left.means(right, metric):
            is_pair = (
                left.ids[chunk, None] < right.ids
                if left is right
                else left.ids[chunk, None] != right.ids
            )
            rows, columns = np.nonzero(
                is_pair & (left.is_split[chunk, None] | right.is_split | every_pair)
            )
            yield rows + chunk.start, columns, means[rows, columns]

            is_pair[rows, columns] = False
            dists = np.where(is_pair, means.round(DECIMALS), np.inf)
            row_nearest[chunk], row_dists[chunk], min_dists = (
                dists.argmin(1),
                dists.min(1),
                dists.min(0),
            )
            is_closer = min_dists < column_dists
            column_nearest[is_closer], column_dists[is_closer] = (
                chunk.start + dists[:, is_closer].argmin(0),
                min_dists[is_closer],
            )
    rows = np.flatnonzero(row_dists < limit)
    columns = np.flatnonzero(
        (column_dists < limit)
        & (row_nearest[column_nearest] != np.arange(len(right.ids)))
    )
    yield rows, row_nearest[rows], row_dists[rows]
    yield column_nearest[columns], columns, column_dists[columns]


def _get_linkage_settings(points: pa.RecordBatch) -> tuple[str, float]:
    return points["metric"][0].as_py(), points["distance_threshold"][0].as_py()


def _compute_tiled_distances(
    points: DataFrame, keys: list[str], every_pair: bool = False
) -> DataFrame:
    """Partition each group's points into ``blocks``, search each block pair once, and sum ``mean`` per cluster pair.

    Open clusters occupy the first ``open_blocks`` blocks. The remaining blocks are only compared against those.
    """
    shard = (
        f"if(metric = 'cosine', 0, pmod(xxhash64(point), ceil(size / {SHARD_POINTS})))"
    )
    shard_hash = f"xxhash64(cluster, {shard})"
    is_open = "known IS NULL OR open_blocks = blocks"
    block = f"if({is_open}, pmod({shard_hash}, open_blocks), open_blocks + pmod({shard_hash}, blocks - open_blocks))"
    other_blocks = "sequence(0, if(block < open_blocks, blocks, open_blocks) - 1)"
    replicated = (
        points.selectExpr("*", f"{block} AS block")
        .drop("known")
        .selectExpr("*", f"explode({other_blocks}) AS other")
    )
    # Number tiles consecutively and assign them round-robin. Hash partitioning would heavily skew the load per task.
    low = "least(block, other)"
    num_partitions = target_partition_count(points.sparkSession)
    tiles = replicated.withColumn(
        "tile",
        F.expr(f"{low} * blocks - {low} * ({low} + 1) div 2 + greatest(block, other)"),
    )
    tiles = tiles.withColumn(
        "_task",
        F.pmod(F.col("tile") + F.hash(*keys), F.lit(num_partitions)).cast("int"),
    )

    def search_tile(tile: pa.RecordBatch) -> arrow.Batches:
        blocks = tile["block"].to_numpy()
        sides = [
            _ClusterBlock(tile.filter(blocks == block)) for block in np.unique(blocks)
        ]
        if len(sides) == 1 and blocks[0] != tile["other"][0].as_py():
            return
        left, right = sides[0], sides[-1]
        for rows, columns, means in _closest_pairs(
            left, right, *_get_linkage_settings(tile), every_pair
        ):
            ids = np.stack([left.ids[rows], right.ids[columns]])
            sizes = np.stack([left.sizes[rows], right.sizes[columns]])
            ids, sizes = np.sort(ids, axis=0), np.take_along_axis(
                sizes, ids.argsort(0), 0
            )
            pair_columns = {
                "low": ids[0],
                "low_size": sizes[0],
                "high": ids[1],
                "high_size": sizes[1],
            }
            yield arrow.extend_batch(
                tile, keys, np.zeros_like(rows), **pair_columns, mean=means
            )

    partitioned = tiles.repartitionById(num_partitions, "_task")
    partials = arrow.map_groups(
        partitioned,
        ["tile", *keys, "_task"],
        search_tile,
        arrow.extend_schema(points, keys, _PAIR_SCHEMA),
    )
    return partials.groupBy(*partials.drop("mean").columns).agg(
        F.sum("mean").alias("mean")
    )


def _nearest_neighbours(points: DataFrame, keys: list[str]) -> DataFrame:
    """Find the ``nearest`` neighbour of each non-final ``cluster``. ``joint_size`` is set for pairs that will merge."""
    pairs = _compute_tiled_distances(points, keys).withColumn(
        "gap", F.expr(f"rint(mean * 1e{DECIMALS}) / 1e{DECIMALS} + 0d")
    )
    known_pairs = points.filter("point = cluster AND known IS NOT NULL").select(
        *keys, "cluster", "size", "known.*"
    )
    both_directions = "stack(2, low, low_size, high, high, high_size, low) AS (cluster, size, nearest)"
    candidates = (
        pairs.drop("mean")
        .union(known_pairs)
        .filter("gap < distance_threshold")
        .selectExpr(*keys, "gap", both_directions)
    )
    nearest = candidates.groupBy(*keys, "cluster", "size").agg(
        F.expr("min(struct(gap, nearest)) AS best")
    )
    pair_window = Window.partitionBy(
        *keys, F.least("cluster", "nearest"), F.greatest("cluster", "nearest")
    )
    joint_size = F.when(
        F.count("*").over(pair_window) == 2, F.sum("size").over(pair_window)
    )
    return nearest.select(*keys, "cluster", "size", "best.*").withColumn(
        "joint_size", joint_size
    )


def _apply_merges(
    points: DataFrame, neighbours: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the next round's points. Cosine clusters keep only a centroid, which determines their mean distances."""
    unchanged = neighbours.filter("joint_size IS NULL").selectExpr(
        *keys, "cluster AS nearest", "size AS nearest_size"
    )
    neighbours = join_skewed(neighbours, unchanged, [*keys, "nearest"], "left")
    merged_id = "nvl2(joint_size, least(cluster, nearest), cluster)"
    reassigned = join_skewed(
        points.drop("size"), neighbours, [*keys, "cluster"]
    ).selectExpr(
        *keys,
        f"{merged_id} AS cluster",
        f"if(metric = 'cosine', {merged_id}, point) AS point",
        "nvl(joint_size, size) AS size",
        "nvl2(nearest_size, struct(nearest, nearest_size, gap), null) AS known",
        "struct(weight, vector) AS part",
    )
    grouped = reassigned.groupBy(*keys, "cluster", "point", "size", "known")
    grouped = grouped.agg(
        F.sum("part.weight").alias("weight"), F.collect_list("part").alias("parts")
    )
    centroid = "zip_with(parts[0].vector, parts[1].vector, (a, b) -> (a * parts[0].weight + b * parts[1].weight) / weight)"
    return grouped.withColumn(
        "vector", F.expr(f"if(size(parts) = 1, parts[0].vector, {centroid})")
    ).drop("parts")


def _merge_from_distance_matrix(
    group: pa.RecordBatch,
    keys: list[str],
    ids: np.ndarray,
    sizes: np.ndarray,
    matrix: np.ndarray,
) -> arrow.Batches:
    """Yield a group's remaining merges from the upper triangle of its mean distance matrix. Overwrites ``matrix``."""
    matrix *= sizes
    matrix *= sizes[:, None]
    parents, heights = graphs.continue_linkage(
        matrix, sizes, limit := _get_linkage_settings(group)[1]
    )
    merged = np.flatnonzero(heights[0] < limit)
    branch_sizes = graphs.subtree_sizes(parents, sizes[None])
    merges = {
        "member": ids[merged],
        "parent": ids[parents[0, merged]],
        "distance": heights[0, merged] + 0,
    }
    yield arrow.extend_batch(
        group,
        keys,
        np.zeros_like(merged),
        **merges,
        branch_size=branch_sizes[0, merged],
    )


def _merge_points_locally(points: DataFrame, keys: list[str]) -> DataFrame:
    def merge_group(group: pa.RecordBatch) -> arrow.Batches:
        clusters = _ClusterBlock(group)
        matrix = np.empty((len(clusters.ids),) * 2)
        for chunk, means in clusters.means(clusters, _get_linkage_settings(group)[0]):
            matrix[chunk] = means
        return _merge_from_distance_matrix(
            group, keys, clusters.ids, clusters.sizes, matrix
        )

    return arrow.map_groups(
        repartition_for_compute(points, keys),
        keys,
        merge_group,
        arrow.extend_schema(points, keys, _MERGE_SCHEMA),
    )


def _merge_clusters_locally(points: DataFrame, keys: list[str]) -> DataFrame:
    def merge_group(pairs: pa.RecordBatch) -> arrow.Batches:
        ids, indices = np.unique([pairs["low"], pairs["high"]], return_inverse=True)
        sizes = np.empty(len(ids), np.int64)
        matrix = np.zeros((len(ids),) * 2)
        indices = indices.reshape(2, -1)
        sizes[indices], matrix[*indices] = [
            pairs["low_size"],
            pairs["high_size"],
        ], pairs["mean"]
        return _merge_from_distance_matrix(pairs, keys, ids, sizes, matrix)

    pairs = _compute_tiled_distances(points, keys, every_pair=True)
    return arrow.map_groups(
        repartition_for_compute(pairs, keys),
        keys,
        merge_group,
        arrow.extend_schema(points, keys, _MERGE_SCHEMA),
    )


def _merge_points(points: DataFrame, keys: list[str]) -> DataFrame:
    target_blocks = math.ceil(
        math.sqrt(2 * points.sparkSession.sparkContext.defaultParallelism)
    )
    growth_factor = (
        f"greatest(1, least({_BLOCK_DIMENSIONS} div dimensions, {_MAX_BLOCK_GROWTH}))"
    )
    blocks = f"""greatest(
        ceil(points / ({BLOCK_POINTS} * {growth_factor})),
        least(ceil(points / {BLOCK_POINTS}), {2 * target_blocks}),
        least(ceil(4 * points / {MAX_LOCAL_POINTS}), {target_blocks})
    )"""
    agg_exprs = (
        "count(*) AS points",
        f"count_if(point = cluster) <= {MAX_LAST_CLUSTERS} AS ends",
        "count(known) AS known",
    )
    agg_exprs += ("greatest(max(size(vector)), 1) AS dimensions",)
    # A group's final round needs the full distance matrix, so cached neighbours are ignored.
    known_fraction = "if(ends, 0, known / points)"
    open_blocks = f"ceil({blocks} * (1 - {known_fraction}))"
    layout = (
        f"{open_blocks} AS open_blocks",
        f"{open_blocks} + ceil({blocks} * {known_fraction}) AS blocks",
    )
    merges, local_points = [], []
    while True:
        group_stats = (
            points.groupBy(*keys)
            .agg(*map(F.expr, agg_exprs))
            .filter(f"points > {MAX_LOCAL_POINTS}")
        )
        large_groups = materialize_as_table(
            group_stats.selectExpr(*keys, "ends", *layout)
        )
        local_points.append(
            join_skewed(points.drop("known"), large_groups, keys, "left_anti")
        )
        num_finishing, num_remaining = large_groups.selectExpr(
            "count_if(ends)", "count_if(NOT ends)"
        ).first()
        if num_finishing:
            merges.append(
                _merge_clusters_locally(
                    join_skewed(points, large_groups.filter("ends"), keys), keys
                )
            )
        if not num_remaining:
            return reduce(
                DataFrame.union,
                merges,
                _merge_points_locally(
                    reduce(DataFrame.unionByName, local_points), keys
                ),
            )
        neighbours = materialize_as_table(
            _nearest_neighbours(
                join_skewed(points, large_groups.filter("NOT ends"), keys), keys
            )
        )
        merged_clusters = neighbours.filter(
            "joint_size IS NOT NULL AND nearest < cluster"
        )
        merges.append(
            merged_clusters.select(*keys, "cluster", "nearest", "gap", "size")
        )
        points = materialize_as_table(_apply_merges(points, neighbours, keys))


def build_merge_tree(members: DataFrame, keys: list[str]) -> DataFrame:
    """The merges of every group, for rows of ``member``, ``vector``, ``metric`` and ``distance_threshold``.

    Members are numbers, and a cluster is named by its lowest. The two clusters with the smallest mean distance merge
    while that is below the threshold; among equal means the lowest names come first. Returns ``keys``, each retired
    ``member``, the ``parent`` that it was merged into, their mean ``distance``, and its ``branch_size`` until then.

    Copies of a vector would join it one round at a time, so they start as one point. Where that point is merged at no
    greater distance than lies between the copies, each of them goes to its parent directly.
    """
    group_keys = [*keys, "metric", "distance_threshold"]
    duplicate_distance = (
        "if(metric = 'cosine' AND forall(vector, x -> x = 0), 1d, 0d) AS between_copies"
    )
    vector_hash = "unhex(sha2(string(transform(vector, x -> bigint(rint(x * 1e12)))), 256)) AS shape"
    members = members.selectExpr(
        *group_keys, "member", "vector", duplicate_distance, vector_hash
    )
    members = materialize_as_table(
        members.filter("between_copies < distance_threshold")
    )
    agg_exprs = (
        "min(member) AS cluster",
        "count(*) AS weight",
        "min_by(vector, member) AS vector",
    )
    points = materialize_as_table(
        members.groupBy(*group_keys, "shape").agg(*map(F.expr, agg_exprs))
    )
    singletons = points.selectExpr(
        "*",
        "cluster AS point",
        "weight AS size",
        f"cast(null AS {_NEIGHBOUR_TYPE}) AS known",
    )
    merges = _merge_points(singletons.drop("shape"), group_keys)

    representatives = points.drop("vector").join(
        merges.withColumnRenamed("member", "cluster"), [*group_keys, "cluster"], "left"
    )
    tree = join_skewed(members, representatives, [*group_keys, "shape"]).selectExpr(
        *keys,
        "member",
        "if(member = cluster OR distance <= between_copies, parent, cluster) AS parent",
        "if(member = cluster, distance, between_copies) AS distance",
        "if(member = cluster AND distance > between_copies, branch_size, 1) AS branch_size",
    )
    return materialize_as_table(tree.dropna(subset="parent"))


def cut_tree(merges: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each ``member`` in ``merges`` to its final ``cluster``, the root of its ``parent`` chain.

    Pointer jumping doubles the path length covered each round, so the number of rounds is logarithmic in tree depth.
    """
    assignments = materialize_as_table(
        merges.selectExpr(*keys, "member", "parent AS cluster", "true AS moved")
    )
    while not assignments.filter("moved").isEmpty():
        ancestors = assignments.selectExpr(
            *keys, "member AS cluster", "cluster AS above"
        )
        updated = join_skewed(assignments, ancestors, [*keys, "cluster"], "left")
        updated = updated.selectExpr(
            *keys,
            "member",
            "nvl(above, cluster) AS cluster",
            "above IS NOT NULL AS moved",
        )
        assignments = materialize_as_table(updated)
    return assignments.drop("moved")
