"""Histogram-based sequence packing: choose length patterns and repeat counts that pack pieces into few sequences.

A pattern is a combination of piece lengths packed into one sequence. Patterns of up to three lengths are enumerated,
and their repeat counts are fitted to the histogram by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon,
2021). Runtime depends only on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_FIRST_FIT_STEPS, _REFIT_STEPS = 300, 60
_MAX_FITS = 30

# A length is a heavy hitter if its frequency exceeds this multiple of the average.
_FLOOD_RATIO = 4

# Proportion of the fitted counts' fractional parts that is rounded to whole sequences before refitting the remainder.
_ROUNDED_SHARE = 0.25

# Objective penalty per padding token. For comparison, leaving all pieces of a length unpacked costs 0.5 per token.
_PADDING_COST = 0.3


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return candidate patterns as columns: one or two observed lengths plus the longest one that still fits.

    A 0 marks an empty slot. A heavy-hitter length would exhaust the filler pieces, so its pairs are also included
    without a filler when no further piece of that length fits.
    """
    capacity = len(histogram) - 1
    lengths = np.union1d(np.flatnonzero(histogram), [0])
    second, first = (lengths[indices] for indices in np.triu_indices(len(lengths)))
    fits = (first > 0) & (first + second <= capacity)
    first, second = first[fits], second[fits]
    third = lengths[
        np.searchsorted(lengths, capacity - first - second, side="right") - 1
    ]
    # If the third length exceeds the second, another pair already yields the same pattern or a fuller one.
    filled_patterns = np.stack([first, second, third])[:, third <= second]
    heavy_hitters = np.where(
        histogram > _FLOOD_RATIO * histogram.sum() / len(lengths),
        np.arange(capacity + 1),
        0,
    )
    allow_unfilled = (third > 0) & (
        capacity - first - second
        < np.maximum(heavy_hitters[first], heavy_hitters[second])
    )
    patterns = np.hstack(
        [filled_patterns, np.stack([first, second, 0 * third])[:, allow_unfilled]]
    )
    is_available = (patterns == 0) | (
        histogram[patterns] >= (patterns[:, None] == patterns).sum(1)
    )
    return np.ascontiguousarray(patterns[:, is_available.all(0)])


def _length_histogram(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    """Return the histogram of piece lengths in the patterns, weighted by their repeat counts."""
    return sum(np.bincount(lengths, repeats, size) for lengths in patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, initial_repeats: np.ndarray, steps: int
) -> np.ndarray:
    """Fit non-negative repeat counts to the histogram, minimizing weighted squared error plus a padding penalty.

    Uses accelerated projected gradient descent. Each count has its own step size, the reciprocal of its row sum in
    the Gram matrix, which is always small enough to be stable.
    """
    # Weight errors by token count and inverse frequency so that a heavily duplicated length doesn't dominate the fit.
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    length_occurrences = _length_histogram(
        patterns, np.ones(patterns.shape[1]), len(histogram)
    )
    step_sizes = 1 / (weights * length_occurrences)[patterns].sum(0)
    padding_penalty = _PADDING_COST * (len(histogram) - 1 - patterns.sum(0))
    repeats = lookahead = initial_repeats
    for step in range(steps):
        gradient = (
            weights
            * (_length_histogram(patterns, lookahead, len(histogram)) - histogram)
        )[patterns].sum(0) + padding_penalty
        previous = repeats
        repeats = np.maximum(lookahead - step_sizes * gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _allocate_pattern(
    plan: Counter[Pattern], remaining: list[int], pattern: Pattern, max_repeats: int
) -> None:
    """Add a pattern to the plan up to ``max_repeats`` times, limited by and deducted from the remaining counts."""
    if count := min(
        max_repeats, *(remaining[length] // pattern.count(length) for length in pattern)
    ):
        plan[pattern] += count
        for length in pattern:
            remaining[length] -= count


def round_fitted_patterns(remaining: list[int]) -> Counter[Pattern]:
    """Round fitted repeat counts to whole sequences, deducting their pieces from ``remaining`` in place.

    A fit spreads small counts over many equally good patterns, so rounding them all at once would not match the
    histogram. Each iteration applies cumulative rounding to only a proportion of the fractional parts, then refits
    the remainder.
    """
    plan = Counter()
    warm_start = np.zeros((len(remaining), len(remaining), 2))
    for iteration in range(_MAX_FITS):
        histogram = np.array(remaining)
        patterns = enumerate_patterns(histogram)
        indices = patterns[0], patterns[1], np.sign(patterns[2])
        repeats = fit_repeats(
            patterns,
            histogram,
            warm_start[indices],
            _REFIT_STEPS if iteration else _FIRST_FIT_STEPS,
        )
        fractional_parts, integer_parts = np.modf(repeats)
        rounded = integer_parts + np.diff(
            np.rint(_ROUNDED_SHARE * np.cumsum(fractional_parts)), prepend=0
        )
        for lengths, count in zip(
            patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist()
        ):
            _allocate_pattern(plan, remaining, tuple(filter(None, lengths)), int(count))
        if remaining == histogram.tolist():
            break
        warm_start[indices] = (1 - _ROUNDED_SHARE) * fractional_parts
    return plan


def _find_best_fill(free_space: int, remaining: list[int]) -> Pattern:
    """Select any number of remaining pieces that best fill ``free_space``, preferring long ones (bitset subset sum)."""
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for length in range(free_space, 0, -1):
        for _ in range(min(remaining[length], free_space // length)):
            history.append((length, reachable))
            reachable |= reachable << length & mask
        if reachable >> free_space:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected.append(length)
            total -= length
    return tuple(reversed(selected))


def pack_residuals(remaining: list[int]) -> Counter[Pattern]:
    """Greedily pack the longest remaining piece with those that best fill its sequence until no pieces remain."""
    plan, capacity = Counter(), len(remaining) - 1
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            available = [
                *remaining[:longest],
                remaining[longest] - 1,
                *remaining[longest + 1 :],
            ]
            _allocate_pattern(
                plan,
                remaining,
                (longest, *_find_best_fill(capacity - longest, available)),
                remaining[longest],
            )
    return plan


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The histogram's last index is the sequence capacity.
    """
    remaining = histogram.tolist()
    return round_fitted_patterns(remaining) + pack_residuals(remaining)
