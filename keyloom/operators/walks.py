"""Personalised PageRank on similarity graphs of any size, without materializing their edges.

A graph consists of cliques, in which each pair of nodes has an edge weighted by the positive dot product of their
vectors. A node may belong to many cliques, in which case its edge weights are summed. Cliques are split into blocks of
bounded size. Each iteration computes the edges between two blocks on the fly from their vectors, so storage is linear
rather than quadratic in the number of nodes. Each iteration's result is written to the shared workspace.

Solving to convergence takes many iterations, so it avoids shuffling a row per node. Block pairs (tiles) are cached in
parts, nodes are bucketed, and each part and bucket exchange one array of values, ordered by the nodes they share.
"""

from __future__ import annotations

import math
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions import arrow
from keyloom.functions.graphs import DAMPING
from keyloom.operators.groups import repartition_for_compute, join_skewed
from keyloom.workspace import materialize_as_table

BLOCK_NODES = 1000

# Approximate number of vector components per part, and the number of parts per bucket.
PART_CELLS = 1 << 20
_PARTS_PER_BUCKET = 4

_MESSAGE_SCHEMA = "part int, bucket int, values array<double>"
_SUM_COLUMNS = ("square", "curvature", "rest")

# Per-bucket arrays, either static or updated every iteration. They are serialized as bytes, which Spark only copies.
_STATIC_DTYPES = {
    "nodes": np.int64,
    "degree": float,
    "parts": np.int32,
    "part_sizes": np.int32,
    "slots": np.int32,
}
_STATE_DTYPES = dict.fromkeys(("residual", "effect", "received"), float)
_ARRAY_DTYPES = _STATIC_DTYPES | _STATE_DTYPES

# Conjugate gradient cuts the error by 1.8x or more per iteration, so only a tolerance below rounding error hits this.
_MAX_SOLVER_ITERATIONS = 100


def _propagate_values(tiles: pa.RecordBatch) -> arrow.Batches:
    """Sum the weighted ``values`` each tile's ``nodes`` receive from ``senders``, or from each other if it is null."""
    nodes, (vectors, senders, values) = tiles["nodes"], (
        tiles[name] for name in ("vectors", "senders", "values")
    )
    columns = (
        column.to_numpy(zero_copy_only=False) for column in (vectors, senders, values)
    )
    received = []
    for size, dst_vectors, src_vectors, src_values in zip(
        arrow.list_sizes(nodes), *columns
    ):
        dst_vectors = dst_vectors.reshape(size, -1)
        weights = (
            dst_vectors
            @ (
                dst_vectors
                if src_vectors is None
                else src_vectors.reshape(len(src_values), -1)
            ).T
        )
        if src_vectors is None:
            np.fill_diagonal(weights, 0)
        received.append(np.maximum(weights, 0, out=weights) @ src_values)
    yield pa.record_batch(
        {"node": nodes.flatten(), "received": np.concatenate(received)}
    )


class SimilarityGraph:
    """An implicit graph defined by ``clique``, ``node`` and ``vector`` rows. Use ``with`` to cache its blocks.

    Node IDs are bigints and must be unique within a clique.
    """

    def __init__(self, members: DataFrame):
        sizes = members.groupBy("clique").count().filter("count > 1")
        sizes = materialize_as_table(
            sizes.selectExpr("clique", f"ceil(count / {BLOCK_NODES}) AS blocks")
        )
        hashed = join_skewed(members, sizes, ["clique"]).withColumn(
            "block_no", F.expr("pmod(xxhash64(node), blocks)")
        )
        sorted_members = F.expr(
            "sort_array(collect_list(struct(node, vector))) AS members"
        )
        blocks = hashed.groupBy("clique", "blocks", "block_no").agg(sorted_members)
        contents = "members.node AS nodes", "flatten(members.vector) AS vectors"
        blocks = blocks.selectExpr(
            "monotonically_increasing_id() AS block",
            "clique",
            "blocks",
            "block_no",
            *contents,
        )
        self._stored = materialize_as_table(blocks)
        self._is_cut = not sizes.filter("blocks > 1").isEmpty()
        self._places = self._stored.select("block", F.explode("nodes").alias("node"))
        # Co-partition the vectors with their block's aggregated values, so that iterations shuffle only the values.
        self._partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._blocks = self._stored.repartition(
            self._partitions, "block"
        ).sortWithinPartitions("block")

    def __enter__(self) -> Self:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        if "_tiles" in vars(self):
            self._tiles.unpersist()

    @cached_property
    def _parts(self) -> int:
        return (
            self._stored.selectExpr(
                "nvl(sum(size(vectors) * (2 * blocks - 1)), 0)"
            ).first()[0]
            // PART_CELLS
            + 1
        )

    @property
    def buckets(self) -> int:
        """The number of buckets. A node's bucket is its ID modulo this number."""
        return math.ceil(self._parts / _PARTS_PER_BUCKET)

    def deal_by(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition rows by ``part`` or ``bucket``, always mapping a key to the same partition."""
        max_partitions = 4 * rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(
            min(self._parts if key == "part" else self.buckets, max_partitions), key
        )

    @cached_property
    def _tiles(self) -> DataFrame:
        null_senders = (
            "cast(null AS array<bigint>) AS sender_nodes",
            "cast(null AS array<double>) AS senders",
        )
        tiles = self._stored.selectExpr(
            "block", "block AS other", "nodes", "vectors", *null_senders
        )
        if self._is_cut:
            split = self._stored.filter("blocks > 1")
            peers = "explode(array_remove(sequence(0, blocks - 1), block_no))"
            sender_cols = (
                "block AS other",
                "nodes AS sender_nodes",
                "vectors AS senders",
            )
            senders = repartition_for_compute(
                split.selectExpr("clique", f"{peers} AS block_no", *sender_cols),
                join_keys := ["clique", "block_no"],
            )
            tiles = tiles.union(
                senders.join(split.hint("merge"), join_keys).select(*tiles.columns)
            )
        tiles = tiles.selectExpr(
            "*", f"int(pmod(xxhash64(block, other), {self._parts})) AS part"
        )
        return (
            self.deal_by(tiles, "part")
            .sortWithinPartitions("part")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def spread(self, messages: DataFrame | None) -> DataFrame:
        """Propagate the ``values`` each ``bucket`` sent to each ``part``, and return the sums its nodes receive there.

        If ``messages`` is None, every node sends 1 and the replies also list their ``nodes``.
        """
        num_buckets = self.buckets
        schema = StructType.fromDDL(f"{_MESSAGE_SCHEMA}, nodes array<bigint>")

        def propagate_part(
            tiles: pa.RecordBatch, incoming: pa.RecordBatch | None = None
        ) -> arrow.Batches:
            senders = pc.coalesce(
                tiles["sender_nodes"], tiles["nodes"].cast(tiles["sender_nodes"].type)
            )
            receivers = tiles["nodes"].flatten()
            nodes, indices = np.unique(
                np.concatenate([receivers, senders.flatten()]), return_inverse=True
            )
            order = np.argsort(nodes % num_buckets, kind="stable")
            values = np.ones(len(nodes))
            if incoming is not None:
                values[order] = incoming.sort_by("bucket")["values"].flatten()
            sender_values = arrow.nest(
                values[indices[len(receivers) :]], arrow.list_sizes(senders)
            )
            [propagated] = _propagate_values(
                tiles.append_column("values", sender_values)
            )
            sums = np.bincount(
                indices[: len(receivers)], propagated["received"], len(nodes)
            )
            bucket_ids, sizes = np.unique(nodes % num_buckets, return_counts=True)
            node_lists = (
                arrow.nest(nodes[order], sizes)
                if incoming is None
                else arrow.nest(nodes[:0], 0 * sizes)
            )
            columns = {
                "bucket": bucket_ids,
                "values": arrow.nest(sums[order], sizes),
                "nodes": node_lists,
            }
            yield arrow.extend_batch(
                tiles, ["part"], np.zeros_like(bucket_ids), **columns
            )

        if messages is None:
            return arrow.map_groups(self._tiles, ["part"], propagate_part, schema)
        return arrow.map_cogroups(
            self._tiles,
            self.deal_by(messages, "part"),
            ["part"],
            propagate_part,
            schema,
        )

    def with_received(self, nodes: DataFrame, value: str) -> DataFrame:
        """Add ``received``: the edge-weighted sum of the SQL expression ``value`` over each node's neighbours.

        ``nodes`` must contain either all or none of each clique's nodes.
        """
        node_values = join_skewed(
            self._places, nodes.selectExpr("node", f"{value} AS value"), ["node"]
        )
        values = F.expr("sort_array(collect_list(struct(node, value))).value AS values")
        block_values = (
            node_values.repartition(self._partitions, "block")
            .groupBy("block")
            .agg(values)
        )
        blocks = self._blocks.hint("merge").join(block_values, "block")
        tiles = blocks.selectExpr(
            "nodes", "vectors", "cast(null AS array<double>) AS senders", "values"
        )
        if self._is_cut:
            join_keys = ["clique", "block_no"]
            peers = "explode(array_remove(sequence(0, blocks - 1), block_no))"
            senders = repartition_for_compute(
                blocks.selectExpr(
                    "clique", f"{peers} AS block_no", "vectors AS senders", "values"
                ),
                join_keys,
            )
            cross_block_tiles = senders.join(
                self._stored.filter("blocks > 1").hint("merge"), join_keys
            )
            tiles = tiles.union(cross_block_tiles.select(*tiles.columns))
        partials = arrow.map_batches(
            tiles, _propagate_values, StructType.fromDDL("node bigint, received double")
        )
        # Include the node rows in the aggregation to avoid joining the sums back to them.
        partials = nodes.withColumn("received", F.lit(0.0)).unionByName(
            partials, allowMissingColumns=True
        )
        node_cols = (
            F.first(name, ignorenulls=True).alias(name)
            for name in partials.drop("node", "received").columns
        )
        return partials.groupBy("node").agg(
            *node_cols, F.sum("received").alias("received")
        )


def _with_restart_probabilities(nodes: DataFrame) -> DataFrame:
    """Return each node's ``restart`` probability (the softmax of ``score`` within its group) and group ``size``."""
    max_scores = nodes.groupBy("group").agg(F.max("score").alias("highest"))
    weights = join_skewed(nodes, max_scores, ["group"]).selectExpr(
        "group", "node", "exp(score - highest) AS weight"
    )
    totals = weights.groupBy("group").agg(
        F.sum("weight").alias("total"), F.count("*").alias("size")
    )
    restarts = join_skewed(weights, totals, ["group"]).selectExpr(
        "group", "node", "size", "weight / total AS restart"
    )
    return materialize_as_table(restarts)


def _divide_by_degree_sql(value: str) -> str:
    return f"if(degree > 0, ({value}) / degree, 0)"


def power_iteration(
    graph: SimilarityGraph, nodes: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Compute ``node`` and ``pagerank`` from ``group``, ``node`` and ``score`` rows, matching ``graphs.pagerank``.

    Cliques must not span groups. Each group iterates independently from a uniform distribution, restarts in
    proportion to ``exp(score)``, and stops once its mean absolute change per node falls below ``tolerance``.
    """
    degrees = graph.with_received(
        _with_restart_probabilities(nodes), "1d"
    ).withColumnRenamed("received", "degree")
    ranks = materialize_as_table(degrees).withColumns(
        {"pagerank": 1 / F.col("size"), "change": F.lit(float("inf"))}
    )
    aggs = (
        "sum(if(degree > 0, 0, pagerank)) AS stranded",
        f"sum(change) >= count(*) * {tolerance}d AS moves",
    )
    result = ranks.select("node", "pagerank").limit(0)
    for _ in range(max_iterations):
        active = materialize_as_table(
            ranks.groupBy("group").agg(*map(F.expr, aggs)).filter("moves").drop("moves")
        )
        if active.isEmpty():
            break
        result = result.union(
            join_skewed(ranks, active, ["group"], "left_anti").select(*result.columns)
        )
        new_rank = F.expr(
            f"{DAMPING}d * (received + stranded * restart) + {1 - DAMPING}d * restart"
        )
        updated = graph.with_received(
            join_skewed(ranks, active, ["group"]), _divide_by_degree_sql("pagerank")
        )
        updated = updated.withColumns(
            {"pagerank": new_rank, "change": F.abs(new_rank - F.col("pagerank"))}
        )
        ranks = materialize_as_table(updated.drop("stranded", "received"))
    return result.union(ranks.select(*result.columns))


def _pack_bucket(
    bucket: pa.RecordBatch, **values: np.ndarray | float
) -> pa.RecordBatch:
    columns = {
        name: [
            (
                np.asarray(value, _ARRAY_DTYPES[name]).tobytes()
                if name in _ARRAY_DTYPES
                else value
            )
        ]
        for name, value in values.items()
    }
    return arrow.extend_batch(bucket[:1], ["bucket"], None, **columns)


def _unpack_bucket(bucket: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(bucket[name][0].as_py(), _ARRAY_DTYPES[name]) for name in names
    ]


def _initial_state(graph: SimilarityGraph, restarts: DataFrame) -> DataFrame:
    """Build one row of arrays per bucket with edges. ``slots`` indexes the nodes shared with each part, by part."""

    def init_bucket(batch: pa.RecordBatch, replies: pa.RecordBatch) -> arrow.Batches:
        batch = batch.sort_by("node")
        replies = replies.sort_by("part")
        nodes = batch["node"].to_numpy()
        restart = batch["restart"].fill_null(0).to_numpy()
        zeros = np.zeros(len(batch))
        slots = np.searchsorted(nodes, replies["nodes"].flatten())
        degree = np.bincount(slots, replies["values"].flatten(), len(nodes))
        static = (
            nodes,
            degree,
            replies["part"],
            arrow.list_sizes(replies["nodes"]),
            slots,
        )
        yield _pack_bucket(
            batch,
            **dict(
                zip(
                    _ARRAY_DTYPES,
                    (*static, np.where(degree > 0, restart, 0), zeros, zeros),
                )
            ),
        )

    bucketed = restarts.selectExpr(
        "node", "restart", f"int(pmod(node, {graph.buckets})) AS bucket"
    )
    schema = arrow.extend_schema(
        bucketed, ["bucket"], ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
    )
    inputs = (graph.deal_by(df, "bucket") for df in (bucketed, graph.spread(None)))
    return materialize_as_table(
        arrow.map_cogroups(*inputs, ["bucket"], init_bucket, schema)
    )


def _next_state(
    graph: SimilarityGraph,
    static: DataFrame,
    state: DataFrame,
    turn: float,
    length: float,
) -> DataFrame:
    """Run one conjugate gradient iteration: update each bucket, propagate its residuals and compute partial sums."""

    def apply_step(bucket: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        degree, residual, effect, received = _unpack_bucket(
            bucket, "degree", *_STATE_DTYPES
        )
        effect = residual - DAMPING * received + turn * effect
        residual = residual - length * effect
        return residual, effect, residual / np.where(degree > 0, degree, np.inf)

    def send(buckets: pa.RecordBatch) -> arrow.Batches:
        for bucket in (buckets.slice(i, 1) for i in range(len(buckets))):
            (parts, sizes, slots), (*_, scaled) = _unpack_bucket(
                bucket, "parts", "part_sizes", "slots"
            ), apply_step(bucket)
            values = arrow.nest(scaled[slots], sizes)
            yield pa.record_batch(
                {
                    "part": parts,
                    "bucket": bucket["bucket"].take(0 * parts),
                    "values": values,
                }
            )

    def receive(bucket: pa.RecordBatch, replies: pa.RecordBatch) -> arrow.Batches:
        (residual, effect, scaled), [slots] = apply_step(bucket), _unpack_bucket(
            bucket, "slots"
        )
        received = np.bincount(
            slots, replies.sort_by("part")["values"].flatten(), len(scaled)
        )
        sums = (
            scaled @ residual,
            scaled @ (residual - DAMPING * received),
            DAMPING * np.abs(received).sum(),
        )
        yield _pack_bucket(
            bucket,
            residual=residual,
            effect=effect,
            received=received,
            **dict(zip(_SUM_COLUMNS, sums)),
        )

    state = state.select("bucket", *_STATE_DTYPES)
    buckets = (
        static.hint("merge")
        .join(graph.deal_by(state, "bucket"), "bucket")
        .drop("nodes")
    )
    replies = graph.deal_by(
        graph.spread(
            arrow.map_batches(buckets, send, StructType.fromDDL(_MESSAGE_SCHEMA))
        ),
        "bucket",
    )
    schema = arrow.extend_schema(
        state, state.columns, ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    )
    return materialize_as_table(
        arrow.map_cogroups(buckets, replies, ["bucket"], receive, schema)
    )


def _solve(
    graph: SimilarityGraph, static: DataFrame, state: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``bucket``, ``residual`` and ``factor`` rows whose products sum to the unnormalised solution.

    Each search direction is a linear combination of the residuals so far, so only the coefficients are tracked.
    """
    prev_norm_sq = float("inf")
    beta = 0.0
    alpha = 0.0
    terms = []
    direction = np.zeros(0)
    factors = np.zeros(0)
    for iteration in range(1, _MAX_SOLVER_ITERATIONS + 1):
        state = _next_state(graph, static, state, beta, alpha)
        terms.append(state.select("bucket", "residual"))
        norm_sq, curvature, remainder = (
            math.fsum(col.to_numpy())
            for col in state.select(*_SUM_COLUMNS).toArrow().columns
        )
        # Error bound after two fixed-point iterations. Normalising a total of at least 1 can at most double the error.
        if (
            2 * remainder * DAMPING / (1 - DAMPING) < tolerance
            or iteration == _MAX_SOLVER_ITERATIONS
        ):
            break
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - (beta * norm_sq / alpha if beta else 0))
        direction = np.append(beta * direction, 1)
        factors = np.append(factors, 0) + alpha * direction
    weighted = zip(
        [*terms, state.select("bucket", "received")],
        [*factors.tolist(), 1.0, DAMPING],
        strict=True,
    )
    return reduce(
        DataFrame.union,
        (term.withColumn("factor", F.lit(factor)) for term, factor in weighted),
    )


def stationary_ranks(
    graph: SimilarityGraph, nodes: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ranks that ``power_iteration`` converges to, with a total error over all nodes below ``tolerance``.

    Isolated nodes only scale the solution, so they are excluded from the solve and each group is normalised at the end.
    Edges are symmetric, so the linear system is positive definite under an inner product weighted by inverse degree.
    It is solved with single-reduction conjugate gradient (Chronopoulos and Gear, 1989), so each iteration is one
    write that also holds the partial sums. The ``residual`` remains correct regardless of the values of those sums.
    """

    def sum_terms(bucket: pa.RecordBatch, terms: pa.RecordBatch) -> arrow.Batches:
        (node_ids, degree), terms = _unpack_bucket(
            bucket, "nodes", "degree"
        ), terms.sort_by("factor")
        total = sum(
            coef.as_py() * _unpack_bucket(terms[i:], "residual")[0]
            for i, coef in enumerate(terms["factor"])
        )
        yield pa.record_batch({"node": node_ids, "solved": total}).filter(degree > 0)

    initial = _initial_state(graph, restarts := _with_restart_probabilities(nodes))
    static = graph.deal_by(initial.select("bucket", *_STATIC_DTYPES), "bucket").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        terms = graph.deal_by(_solve(graph, static, initial, tolerance), "bucket")
        solved = arrow.map_cogroups(
            static,
            terms,
            ["bucket"],
            sum_terms,
            StructType.fromDDL("node bigint, solved double"),
        )
        ranks = restarts.join(solved.hint("merge"), "node", "left")
        ranks = materialize_as_table(
            ranks.selectExpr(
                "group", "node", "greatest(nvl(solved, restart), 0) AS pagerank"
            )
        )
    finally:
        static.unpersist()
    totals = ranks.groupBy("group").agg(F.sum("pagerank").alias("total"))
    return join_skewed(ranks, totals, ["group"]).selectExpr(
        "node", "pagerank / total AS pagerank"
    )
