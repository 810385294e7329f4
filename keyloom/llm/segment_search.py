"""Exact inner-product search over integer vectors, pruned using per-segment statistics.

Two segments of ``w`` components with means ``m``, ``n`` and standard deviations ``s``, ``t`` have an inner product
within ``w * (m * n ± s * t)``. Summing over a few long segments gives a cheap bound on the score, and shorter segments
give a tighter one. A pair is scored exactly only if it is not pruned at any segment level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from keyloom.llm.batches import expand_ranges, sizes_to_offsets

LOWEST_SCORE, HIGHEST_SCORE = -(1 << 62), 1 << 62

# Bounds are widened by this fraction of the product of the two vector norms to cover all rounding error.
_BOUND_TOLERANCE = 1e-9

# Block sizes for anchors and rows. Matches from each row block raise the score threshold for later blocks.
_ANCHOR_STEP, _ROW_STEP = 128, 1024

# If more than 1 / _DENSE_RATIO of all pairs remain, a dense matrix product is faster than gathering them.
_DENSE_RATIO = 32


def segment_widths(dimensions: int) -> list[int]:
    """Return each level's segment width: about four segments at first, then four times as many, down to width 2."""
    widths = [max(2, (1 << (dimensions - 1).bit_length()) // 4)]
    while widths[-1] > 2:
        widths.append(max(2, widths[-1] // 4))
    return widths


class SegmentSummary(NamedTuple):
    """Segment means and standard deviations for one level, scaled by the square root of the segment width.

    ``deviations`` has an extra column for the rounding tolerance.
    """

    means: np.ndarray
    deviations: np.ndarray


class VectorBlock(NamedTuple):
    """A block of labelled vectors with segment summaries for each level, from coarse to fine."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[SegmentSummary]
    longest: float

    @classmethod
    def of(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> VectorBlock:
        widths = segment_widths(vectors.shape[1])
        levels = []
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % widths[0]))
        )
        norms = np.linalg.norm(padded, axis=1, keepdims=True)
        for width in widths:
            segments = padded.reshape(len(padded), -1, width) * np.sqrt(width)
            levels.append(
                SegmentSummary(
                    segments.mean(2),
                    np.hstack([segments.std(2), norms * np.sqrt(_BOUND_TOLERANCE)]),
                )
            )
        return cls(ids, labels, vectors, levels, norms.max())


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given row pairs, specified as flat indices into ``left @ right.T``."""
    if left.dtype.kind == "f" and len(pairs) * _DENSE_RATIO > len(left) * len(right):
        return (left @ right.T).take(pairs)
    return np.einsum("ij,ij->i", left[pairs // len(right)], right[pairs % len(right)])


def surviving_pairs(
    anchors: VectorBlock,
    rows: VectorBlock,
    pairs: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the pairs whose score bounds overlap their anchor's ``[low, high]`` range at every level."""
    anchor_idx = pairs // len(rows.ids)
    low = low.astype(np.float64)
    high = high.astype(np.float64)
    for left, right in zip(anchors.levels, rows.levels):
        centre = _pair_inner_products(left.means, right.means, pairs)
        radius = _pair_inner_products(left.deviations, right.deviations, pairs)
        overlaps = (centre + radius >= low[anchor_idx]) & (
            centre - radius <= high[anchor_idx]
        )
        if not overlaps.all():
            pairs = pairs[overlaps]
            anchor_idx = anchor_idx[overlaps]
    return pairs


def exact_scores(
    anchors: VectorBlock, rows: VectorBlock, pairs: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using faster float64 arithmetic when every partial sum is exactly representable."""
    if (score_bound := anchors.longest * rows.longest) >= HIGHEST_SCORE:
        raise OverflowError(
            "inner products of these vectors may not fit into 64 bits; quantize them more coarsely"
        )
    dtype = np.float64 if score_bound < 1 << 52 else np.int64
    return _pair_inner_products(
        anchors.vectors.astype(dtype), rows.vectors.astype(dtype), pairs
    ).astype(np.int64)


def split_into_blocks(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, block_size: int
) -> list[VectorBlock]:
    return [
        VectorBlock.of(
            *(column[i : i + block_size] for column in (ids, labels, vectors))
        )
        for i in range(0, len(ids), block_size)
    ]


def _top_k_per_band(
    anchors: VectorBlock,
    band_counts: np.ndarray,
    bands: np.ndarray,
    row_blocks: list[VectorBlock],
    same_label: bool,
    limit: int,
) -> np.ndarray:
    band_offsets, (low, high) = sizes_to_offsets(band_counts)[:-1], bands.T.copy()
    top_k = np.empty((3, 0), np.int64)
    max_scores = np.maximum.reduceat(high, band_offsets)
    for rows in row_blocks:
        if same_label and not np.isin(rows.labels, anchors.labels).any():
            continue
        min_scores = np.minimum.reduceat(low, band_offsets)
        eligible = ((anchors.labels[:, None] == rows.labels) == same_label) & (
            anchors.ids[:, None] != rows.ids
        )
        pairs = surviving_pairs(
            anchors, rows, np.flatnonzero(eligible), min_scores, max_scores
        )
        (anchor_idx, row_idx), scores = np.divmod(pairs, len(rows.ids)), exact_scores(
            anchors, rows, pairs
        )

        hits = np.flatnonzero(
            (scores >= min_scores[anchor_idx]) & (scores <= max_scores[anchor_idx])
        )
        band_idx = expand_ranges(
            band_offsets[anchor_idx[hits]], band_counts[anchor_idx[hits]]
        )
        hits = np.repeat(hits, band_counts[anchor_idx[hits]])
        candidates = np.stack([band_idx, scores[hits], rows.ids[row_idx[hits]]])
        top_k = np.hstack(
            [
                top_k,
                candidates[
                    :,
                    (candidates[1] >= low[band_idx])
                    & (candidates[1] <= high[band_idx]),
                ],
            ]
        )
        # Each anchor scans rows by ascending id and the sort is stable, so only a higher score evicts a match.
        top_k = top_k[:, np.lexsort((-top_k[1], top_k[0]))]
        ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        low[top_k[0, ranks == limit]] = top_k[1, ranks == limit] + 1
        top_k = top_k[:, ranks <= limit]
    return top_k


def search_bands(
    anchors: tuple[np.ndarray, np.ndarray, np.ndarray],
    band_counts: np.ndarray,
    bands: np.ndarray,
    rows: tuple[np.ndarray, np.ndarray, np.ndarray],
    same_label: bool,
    limit: int,
) -> np.ndarray:
    """Return the top ``limit`` rows per score band, by score descending and then id, as (band, score, id) columns.

    ``anchors`` and ``rows`` are tuples of ids, numeric labels and vectors. ``band_counts`` gives each anchor's number
    of consecutive ``bands`` (at least one), each an inclusive minimum and maximum score. An anchor is compared with
    rows that have a different id and, depending on ``same_label``, the same or a different label. With ``same_label``,
    both sides are sorted by label so that most block pairs can be skipped.
    """
    anchor_order, row_order = (
        np.lexsort((ids, labels * same_label)) for ids, labels, _ in (anchors, rows)
    )
    row_blocks = split_into_blocks(*(column[row_order] for column in rows), _ROW_STEP)
    band_offsets = sizes_to_offsets(band_counts)
    results = []
    for start in range(0, len(band_counts), _ANCHOR_STEP):
        anchor_idx = anchor_order[start : start + _ANCHOR_STEP]
        block = VectorBlock.of(*(column[anchor_idx] for column in anchors))
        band_idx = expand_ranges(band_offsets[anchor_idx], band_counts[anchor_idx])
        top_k = _top_k_per_band(
            block,
            band_counts[anchor_idx],
            bands[band_idx],
            row_blocks,
            same_label,
            limit,
        )
        results.append(np.vstack([band_idx[top_k[0]], top_k[1:]]))
    hits = np.hstack(results)
    return hits[:, np.argsort(hits[0], kind="stable")]
