"""Connected components by recursive graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrow import Batches
from keyloom.operators.groups import join_skewed
from keyloom.session import ship_package
from keyloom.workspace import materialize_as_table

# Approximate number of edges that a task contracts at a time.
CHUNK_LINKS = 1_000_000


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Contract edges into star graphs, with one (``node``, ``root``) row per node per chunk. Any chunking is valid."""
    chunk_size = CHUNK_LINKS

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        return pa.record_batch(list(find_local_roots(*endpoints)), ["node", "root"])

    def contract_partition(batches: Batches) -> Batches:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    symmetric_edges = links.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    )
    # Rebalancing co-locates each node's edges, but splits skewed nodes that have too many edges for one task.
    partitioned_edges = symmetric_edges.hint("rebalance", "a").sortWithinPartitions("a")
    ship_package(links.sparkSession)
    return materialize_as_table(
        partitioned_edges.mapInArrow(contract_partition, "node bigint, root bigint")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest reachable node), given bigint edge columns ``a`` and ``b``.

    Each task contracts its edges into star graphs. Stars that share a node are then connected, giving a smaller
    graph that is solved recursively. Every step is materialized in the shared directory.
    """
    stars = _contract_to_stars(links)
    parents = stars.groupBy("node").agg(F.min("root").alias("component"))
    overlaps = join_skewed(stars, parents, ["node"]).filter("root <> component")
    remaining_edges = materialize_as_table(
        overlaps.selectExpr("root AS a", "component AS b").distinct()
    )
    if remaining_edges.isEmpty():
        return stars.distinct().withColumnRenamed("root", "component")
    component_mapping = connected_components(remaining_edges).selectExpr(
        "node AS component", "component AS merged"
    )
    resolved = join_skewed(parents, component_mapping, ["component"], "left")
    return materialize_as_table(
        resolved.selectExpr("node", "coalesce(merged, component) AS component")
    )
