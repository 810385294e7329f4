"""Average-linkage clustering and PageRank on complete graphs, one graph per corpus or cluster.

Small graphs are batched as stacked dense matrices. Larger graphs are processed in row blocks, so memory grows
linearly rather than quadratically with the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from keyloom.functions.common import DECIMALS
from keyloom.functions.vectors import distances, similarities

DAMPING = 0.85

# Maximum number of distances or similarities in one in-memory block.
MATRIX_CELLS = 1 << 21


def _blocks(rows: int, cells_per_row: int) -> Iterator[tuple[int, int]]:
    block_size = max(1, MATRIX_CELLS // cells_per_row)
    return (
        (start, min(start + block_size, rows)) for start in range(0, rows, block_size)
    )


class _PrecomputedDistanceSums:
    """Pairwise distance sums between clusters, stored as one dense matrix per group."""

    def __init__(self, totals: np.ndarray):
        self._totals = totals
        indices = np.arange(totals.shape[1])
        self._totals[:, indices, indices] = np.inf

    def nearest(self, is_active: np.ndarray) -> np.ndarray:
        return self._totals.min(2, where=is_active[:, None, :], initial=np.inf)

    def rows(self, groups: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        return self._totals[groups, clusters]

    def merge(self, groups: np.ndarray, targets: np.ndarray, gone: np.ndarray) -> None:
        totals = self._totals
        totals[groups, targets] = totals[groups, :, targets] = (
            totals[groups, targets] + totals[groups, gone]
        )


class _OnDemandDistanceSums:
    """Pairwise distance sums for a single large group, computed from the vectors one cluster at a time."""

    def __init__(self, vectors: np.ndarray, metric: str):
        self._vectors = np.asfortranarray(vectors[0])
        self._metric = metric
        self._owners = np.arange(len(self._vectors))
        # LRU cache mapping a cluster to the summed distances from its members to every point.
        self._recent = {}

    def nearest(self, is_active: np.ndarray) -> np.ndarray:
        min_distances = np.empty(len(self._owners))
        for start, end in _blocks(len(min_distances), len(min_distances)):
            block = distances(self._vectors[start:end], self._metric, self._vectors)
            np.fill_diagonal(block[:, start:], np.inf)
            min_distances[start:end] = block.min(1, where=is_active, initial=np.inf)
        return min_distances[None]

    def rows(self, groups: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        totals = np.bincount(self._owners, self._reach(clusters[0]), len(self._owners))
        totals[clusters[0]] = np.inf
        return totals[None]

    def merge(self, groups: np.ndarray, targets: np.ndarray, gone: np.ndarray) -> None:
        for target, source in zip(targets, gone):
            self._recent[target] = self._reach(target) + self._reach(source)
            self._recent.pop(source)
            self._owners[self._owners == source] = target

    def _reach(self, cluster: int) -> np.ndarray:
        if (sums := self._recent.pop(cluster, None)) is None:
            members = self._vectors[self._owners == cluster]
            if self._metric == "cosine":
                sums = len(members) - self._vectors @ members.sum(0)
            else:
                blocks = (
                    members[start:end]
                    for start, end in _blocks(len(members), len(self._owners))
                )
                sums = sum(
                    distances(block, self._metric, self._vectors).sum(0)
                    for block in blocks
                )
        while len(self._recent) * len(sums) > 8 * MATRIX_CELLS:
            del self._recent[next(iter(self._recent))]
        self._recent[cluster] = sums
        return sums


def average_linkage(
    vectors: np.ndarray, metric: str, sizes: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the two closest clusters in each group while their mean distance is below the group's threshold.

    ``vectors`` has shape ``(groups, k, dimensions)``; entries beyond a group's size in ``sizes`` are padding. A
    cluster's id is its lowest member index, and ties are broken by lowest id.
    Returns each member's parent in the merge tree and its merge height, the threshold above which it is merged.
    """
    num_groups, k = vectors.shape[:2]
    is_large = num_groups == 1 and k * k > MATRIX_CELLS
    totals = (
        _OnDemandDistanceSums(vectors, metric)
        if is_large
        else _PrecomputedDistanceSums(distances(vectors, metric))
    )
    return _merge_closest(totals, np.ones((num_groups, k)), sizes, thresholds)


def continue_linkage(
    totals: np.ndarray, counts: np.ndarray, limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Resume ``average_linkage`` for one group from cluster sizes ``counts``. Overwrites the distance sums ``totals``."""
    for row in range(1, len(totals)):
        totals[row, :row] = totals[:row, row]
    sizes = np.array([len(counts)])
    thresholds = np.array([limit])
    return _merge_closest(
        _PrecomputedDistanceSums(totals[None]),
        counts[None].astype(float),
        sizes,
        thresholds,
    )


def _merge_closest(
    totals: _PrecomputedDistanceSums | _OnDemandDistanceSums,
    counts: np.ndarray,
    sizes: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run agglomerative clustering on all groups, with at most one merge per group in each iteration.

    Merging never reduces a cluster's distance to its nearest neighbour, so each cluster tracks a lower bound on
    that distance and only the one with the smallest bound is re-evaluated (Müllner, 2011).
    """
    (num_groups, k), indices = counts.shape, np.arange(counts.shape[1])
    inf_mask = np.where(indices < sizes[:, None], 0, np.inf)
    bounds = (totals.nearest(inf_mask == 0) / (counts * counts.max())).round(
        DECIMALS
    ) + inf_mask
    parents = np.tile(indices, (num_groups, 1))
    heights = np.full((num_groups, k), np.inf)
    max_heights = np.full(num_groups, -np.inf)

    active = np.arange(num_groups)
    while len(active):
        candidate = bounds[active].argmin(1)
        bound = bounds[active, candidate]
        means = (
            totals.rows(active, candidate)
            / (counts[active] * counts[active, candidate, None])
        ).round(DECIMALS) + inf_mask[active]
        nearest = means.argmin(1)
        bounds[active, candidate] = min_distance = means[
            np.arange(len(active)), nearest
        ]

        should_merge = (min_distance <= bound) & (bound < thresholds[active])
        group, (target, source) = active[should_merge], np.sort(
            [candidate[should_merge], nearest[should_merge]], axis=0
        )
        max_heights[group] = np.maximum(max_heights[group], min_distance[should_merge])
        parents[group, source], heights[group, source] = target, max_heights[group]
        totals.merge(group, target, source)
        counts[group, target] += counts[group, source]
        inf_mask[group, source] = bounds[group, source] = np.inf
        active = active[bound < thresholds[active]]
    return parents, heights


def subtree_sizes(parents: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``counts`` over each member and all of its descendants in the merge tree."""
    sizes = counts.copy()
    groups = np.arange(len(parents))
    for member in range(parents.shape[1] - 1, 0, -1):
        sizes[groups, parents[:, member]] += sizes[:, member] * (
            parents[:, member] != member
        )
    return sizes


def cut_tree(
    parents: np.ndarray, heights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each member's cluster label at ``thresholds``, which must not exceed those used for the linkage."""
    labels = np.where(
        heights < thresholds[:, None], parents, np.arange(parents.shape[1])
    )
    while not np.array_equal(labels, roots := np.take_along_axis(labels, labels, 1)):
        labels = roots
    return labels


def pagerank(
    vectors: np.ndarray, scores: np.ndarray, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Compute personalised PageRank for each group of a ``(groups, members, dimensions)`` array.

    Edge weights are the positive dot products, and restart probabilities are proportional to ``exp(scores)``. A
    group converges after the first iteration whose L1 change is below ``tolerance`` times the number of members.
    """
    size = scores.shape[1]
    blocks = list(_blocks(size, scores.size))

    @lru_cache(maxsize=8)
    def get_edge_weights(start: int, end: int) -> np.ndarray:
        block = similarities(vectors[:, start:end], vectors)
        block[:, np.arange(end - start), np.arange(start, end)] = 0
        return np.maximum(block, 0, out=block)

    out_weights = np.hstack([get_edge_weights(*block).sum(2) for block in blocks])
    is_dangling = out_weights == 0
    restart = np.exp(scores - scores.max(1, keepdims=True))
    restart /= restart.sum(1, keepdims=True)

    ranks = np.full(scores.shape, 1 / size)
    unconverged = np.ones(len(scores), bool)
    for _ in range(max_iterations):
        contribs = ranks / np.where(is_dangling, 1, out_weights)
        incoming = sum(
            (contribs[:, None, start:end] @ get_edge_weights(start, end))[:, 0]
            for start, end in blocks
        )
        incoming += (ranks * is_dangling).sum(1, keepdims=True) * restart
        new_ranks = np.where(
            unconverged[:, None], DAMPING * incoming + (1 - DAMPING) * restart, ranks
        )
        unconverged &= np.abs(new_ranks - ranks).sum(1) >= size * tolerance
        ranks = new_ranks
        if not unconverged.any():
            break
    return ranks
