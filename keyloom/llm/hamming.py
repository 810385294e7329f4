"""Link 64-bit fingerprints within a given Hamming distance using the generalised pigeonhole principle.

If the bits are split into ``m`` partitions whose thresholds sum to ``distance - m + 1``, two fingerprints within the
distance are within the threshold of at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space",
2018). A threshold of -1 skips a partition. Cost estimates only affect performance: every allocation finds every link.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.arrow import Batches, map_batches
from keyloom.llm.batches import sizes_to_offsets, sum_counters
from keyloom.llm.components import CHUNK_LINKS, find_local_roots
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

BITS = 64

# Partitions are split into chunks of at most this many bits, each with an exact histogram.
HISTOGRAM_BITS = 13

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 400

# A bucket with more fingerprints or probes than this is split into tiles, which are distributed across tasks.
TILE_ROWS = 2048

_PROBES_PER_BATCH = 1 << 20

BitPositions = tuple[int, ...]


def _get_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _project(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    """Extract the given bits from each value and pack them into an integer."""
    return sum(
        ((values >> bit) & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


@cache
def _flip_masks(bits: BitPositions, radius: int) -> np.ndarray:
    """Return all XOR masks that flip between 1 and ``radius`` of the given bits."""
    subsets = (
        subset for count in range(1, radius + 1) for subset in combinations(bits, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _split_evenly(total: int, parts: int) -> list[int]:
    return [total // parts + (part < total % parts) for part in range(parts)]


def choose_partition_count(num_rows: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed fingerprints. More rows favour wider keys."""

    def estimate_cost(parts: int) -> float:
        splits = zip(_split_evenly(BITS, parts), _split_evenly(max_distance + 1, parts))
        return sum(
            _ball_size(width, budget - 1) * (PROBE_COST + num_rows / 2**width)
            for width, budget in splits
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, parts: int
) -> list[BitPositions]:
    """Group correlated bits into partitions using their pairwise co-occurrence counts.

    This confines skew to a few partitions, which fingerprints with hot keys can then skip.
    """
    mean = np.diag(cooccurrence) / total
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence / total - np.outer(mean, mean)) / np.outer(
        std, std
    )
    remaining, partitions = list(range(BITS)), []
    for width in _split_evenly(BITS, parts):
        group = []
        while len(group) < width:
            group.append(
                remaining.pop(
                    int(
                        correlation[np.ix_(remaining, group or remaining)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(tuple(group))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds, by partition and query, that are guaranteed to find every link.

    ``costs[partition, threshold + 1, query]`` covers thresholds from -1 to the maximum distance.
    """
    parts, num_thresholds, num_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, parts):
        totals = [
            min_costs[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])
    remaining = np.full(num_queries, num_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _distance_distribution(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance and chunk value, return the fraction of fingerprints at exactly that distance."""
    values = np.arange(len(histogram))
    pmf = np.zeros((max_distance + 1, len(histogram)))
    pmf[0] = histogram / histogram.sum()
    for bit in range(len(histogram).bit_length() - 1):
        pmf[1:] += pmf[:-1, values ^ (1 << bit)]
    return pmf


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            (left[: total + 1] * right[total::-1]).sum(axis=0)
            for total in range(len(left))
        ]
    )


def _split_partition(partition: BitPositions) -> list[BitPositions]:
    return [
        partition[start : start + HISTOGRAM_BITS]
        for start in range(0, len(partition), HISTOGRAM_BITS)
    ]


@dataclass(frozen=True)
class Partitioning:
    """Bit partitions and per-chunk distance distributions. Uses a few megabytes regardless of the fingerprint count."""

    total: int
    partitions: list[BitPositions]
    shares: dict[BitPositions, np.ndarray]

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            np.stack([self._costs(values, partition) for partition in self.partitions])
        )

    def _costs(self, values: np.ndarray, partition: BitPositions) -> np.ndarray:
        # Assume the chunks of a partition are independent.
        pmf = reduce(
            _convolve,
            (
                self.shares[chunk][:, _project(values, chunk)]
                for chunk in _split_partition(partition)
            ),
        )
        probes = np.array(
            [
                float(_ball_size(len(partition), radius) - 1)
                for radius in range(len(pmf))
            ]
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                self.total * pmf.cumsum(axis=0) + PROBE_COST * probes[:, None],
            ]
        )

    def entries(self, batch: pa.RecordBatch) -> Batches:
        """Yield an index entry for each fingerprint in every partition, plus an entry for each other key it probes."""
        values = _get_fingerprints(batch)
        for part, (partition, radii) in enumerate(
            zip(self.partitions, self.thresholds(values))
        ):
            keys = values & np.uint64(sum(1 << bit for bit in partition))
            yield _build_entry_batch(part, keys, values, True, radii >= 0)
            for radius in np.unique(radii[radii > 0]):
                masks = _flip_masks(partition, int(radius))
                rows = np.flatnonzero(radii == radius)
                for batch_rows in np.array_split(
                    rows, math.ceil(len(rows) * len(masks) / _PROBES_PER_BATCH)
                ):
                    probe_keys = (keys[batch_rows, None] ^ masks).ravel()
                    yield _build_entry_batch(
                        part,
                        probe_keys,
                        np.repeat(values[batch_rows], len(masks)),
                        False,
                        True,
                    )


def _build_entry_batch(
    part: int, keys: np.ndarray, values: np.ndarray, indexed: bool, probing
) -> pa.RecordBatch:
    columns = {
        "part": np.full(len(keys), part),
        "key": keys.view(np.int64),
        "fingerprint": values.view(np.int64),
    }
    return pa.record_batch(
        {
            **columns,
            "indexed": np.full(len(keys), indexed),
            "probing": np.full(len(keys), probing),
        }
    )


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        (_get_fingerprints(batch)[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1
    ).astype(np.float64)
    return np.append((bits.T @ bits).ravel(), len(bits)).astype(np.int64)


def build_partitioning(
    fingerprints: DataFrame, max_distance: int, parts: int | None = None
) -> Partitioning | None:
    """Partition the bits using statistics over all fingerprints. Return None if the input is empty."""
    counters = sum_counters(fingerprints, _count_bit_pairs, BITS * BITS + 1)
    if not (total := int(counters[-1])):
        return None
    cooccurrence = counters[:-1].reshape(BITS, BITS)
    partitions = group_correlated_bits(
        cooccurrence, total, parts or choose_partition_count(total, max_distance)
    )
    chunks = [
        chunk for partition in partitions for chunk in _split_partition(partition)
    ]
    offsets = sizes_to_offsets([1 << len(chunk) for chunk in chunks])

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        values = _get_fingerprints(batch)
        return np.concatenate(
            [
                np.bincount(_project(values, chunk), minlength=1 << len(chunk))
                for chunk in chunks
            ]
        )

    histograms = np.split(
        sum_counters(fingerprints, count_values, offsets[-1]), offsets[1:-1]
    )
    distributions = {
        chunk: _distance_distribution(counts, max_distance)
        for chunk, counts in zip(chunks, histograms)
    }
    return Partitioning(total, partitions, distributions)


def _tiles(entries: DataFrame) -> DataFrame:
    """Salt entries with a ``tile`` so each probe shares exactly one tile with each fingerprint in its bucket."""
    bands, lanes = (
        F.ceil(F.count_if(flag) / TILE_ROWS) for flag in ("indexed", "probing")
    )
    grid_sizes = entries.groupBy("part", "key").agg(
        bands.alias("bands"), lanes.alias("lanes")
    )
    skewed_buckets = materialize_as_table(grid_sizes.filter("bands > 1 OR lanes > 1"))
    joined_df = join_skewed(
        entries, skewed_buckets, ["part", "key"], "left"
    ).withColumns({name: F.greatest(name, F.lit(1)) for name in ("bands", "lanes")})
    band = "pmod(xxhash64(fingerprint), bands)"
    lane = "pmod(xxhash64(fingerprint), lanes)"
    index_tiles = (
        f"if(indexed, sequence({band} * lanes, ({band} + 1) * lanes - 1), array())"
    )
    probe_tiles = f"if(probing, sequence({lane}, bands * lanes - 1, lanes), array())"
    tiles = F.expr(
        f"if(bands * lanes = 1, array(0L), array_union({index_tiles}, {probe_tiles}))"
    )
    flags = (
        f"indexed AND tile div lanes = {band} AS indexed",
        f"probing AND tile % lanes = {lane} AS probing",
    )
    return joined_df.withColumn("tile", F.explode(tiles)).selectExpr(
        "key", "part", "tile", "fingerprint", *flags
    )


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    columns = (batch[name].to_numpy() for name in ("key", "part", "tile"))
    return sizes_to_offsets(
        reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    )


def _spanning_links(links: list[np.ndarray]) -> np.ndarray:
    nodes, roots = find_local_roots(*np.concatenate(links, axis=1))
    return np.stack([nodes, roots])[:, nodes != roots]


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each probe with the larger fingerprints in its tile. The batch must contain complete, sorted tiles."""
    values = _get_fingerprints(batch)
    tiles = _tile_numbers(batch)
    indexed, probing = (
        np.flatnonzero(batch[flag].to_numpy(zero_copy_only=False))
        for flag in ("indexed", "probing")
    )
    starts = np.searchsorted(indexed, probing, "right")
    counts = np.searchsorted(tiles[indexed], tiles[probing], "right") - starts
    order = np.argsort(-counts)
    indexed_values = values[indexed]
    probes = values[probing[order]]
    starts = starts[order]
    links, num_buffered = [np.empty((2, 0), np.uint64)], 0
    # Vectorized over probes: step k compares each probe with its k-th candidate, if it has one.
    for step, num_active in enumerate(
        np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)))
    ):
        candidates = indexed_values[step:][starts[:num_active]]
        matches = np.flatnonzero(
            np.bitwise_count(candidates ^ probes[:num_active]) <= max_distance
        )
        if len(matches):
            links.append(np.stack([probes[matches], candidates[matches]]))
            num_buffered += len(matches)
        if num_buffered > CHUNK_LINKS:
            links, num_buffered = [_spanning_links(links)], 0
    return pa.record_batch(
        [
            np.ascontiguousarray(nodes).view(np.int64)
            for nodes in _spanning_links(links)
        ],
        ["a", "b"],
    )


def near_links(
    fingerprints: DataFrame, max_distance: int, parts: int | None = None
) -> DataFrame:
    """Return links ``a``, ``b`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct values in the bigint column ``fingerprint``. Tasks reduce
    their verified pairs to a spanning forest, which avoids emitting every pair in a cluster of near-duplicates.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    partitioning = build_partitioning(fingerprints, max_distance, parts)
    if partitioning is None:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b")
    partitioning_bc = spark.sparkContext.broadcast(partitioning)
    schema = StructType.fromDDL(
        "part bigint, key bigint, fingerprint bigint, indexed boolean, probing boolean"
    )
    tiles = _tiles(
        map_batches(
            fingerprints, lambda batch: partitioning_bc.value.entries(batch), schema
        )
    )

    def verify_tiles(batches: Batches) -> Batches:
        carryover = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*carryover, batch])
            tile_ids = _tile_numbers(rows)
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            carryover = [rows.slice(last_tile_start)]
            yield _verify_candidates(rows.slice(0, last_tile_start), max_distance)
        for rows in carryover:
            yield _verify_candidates(rows, max_distance)

    sorted_df = tiles.repartition("key", "part", "tile").sortWithinPartitions(
        "key", "part", "tile", "fingerprint"
    )
    return materialize_as_table(
        sorted_df.mapInArrow(verify_tiles, "a bigint, b bigint")
    )
