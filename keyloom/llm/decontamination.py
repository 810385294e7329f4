"""Detect benchmark contamination in training documents using approximate word-level matching.

For an item with an error budget of ``k`` edits, ``k + 1`` non-overlapping n-grams are selected. By the pigeonhole
principle, every passage within the budget contains at least one of them unchanged, so only the regions around exact
n-gram hits are aligned with the item. Any such n-grams are valid, so rare ones are selected to avoid searching for a
question stem that many items share.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    expand_ranges,
    map_texts,
    sizes_to_offsets,
    sum_runs,
    repartition_small_input,
)
from keyloom.llm.words import WordCache
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

# Approximate text size of each broadcast group of benchmark items. The documents are scanned once per group.
GROUP_BYTES = 16 << 20

_MATCH_FIELDS = ["item_id", "distance", "item_words", "first_word", "n_words"]
_MATCHES_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _MATCH_FIELDS)}>>"
)

# In scripts that are written without spaces, each character counts as a word.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
)
_WORD = regex.compile(
    rf"[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{N}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+",
    regex.V1,
)

_OOV_ID = 0
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_MAX_NGRAM_LENGTH = 6
_BISECTION_STEPS = 12

# Approximate number of n-gram hits, or words in candidate regions, held in memory at a time.
CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a passage to a benchmark item."""

    # Error budget: allowed word substitutions, insertions and deletions as a percentage of item length, rounded down.
    max_error_percent: int = 25
    # Shorter items are treated as common phrases and only match if they make up the entire document.
    min_item_words: int = 1

    def __post_init__(self):
        if not 0 <= self.max_error_percent < 100:
            raise ValueError("max_error_percent must be between 0 and 99")


def normalized_words(text: str) -> list[str]:
    """Split text into alphanumeric words after NFKC normalization and case folding."""
    if text.isascii() and text.isalnum():
        return [text.lower()]
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def edit_distances(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> list[int]:
    """Return the minimum edit distance from ``pattern`` to a substring ending at each position in ``text``.

    Uses Myers' bit-parallel algorithm (1999), which encodes a column of the distance matrix as bit vectors of its
    positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    distances = []
    for symbol in text:
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | (full_mask ^ (diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        distances.append(distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
    return distances


def _hash_ngrams(word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start positions and hashes for each n-gram length, skipping n-grams with out-of-vocabulary words."""
    word_ids, starts = np.append(word_ids, np.uint32(_OOV_ID)), np.flatnonzero(
        word_ids != _OOV_ID
    )
    hashes = word_ids[starts] * _HASH_FACTOR
    for length in range(1, _MAX_NGRAM_LENGTH):
        yield starts, hashes
        next_ids = word_ids[length:][starts]
        extendable = np.flatnonzero(next_ids != _OOV_ID)
        starts = starts[extendable]
        hashes = (hashes[extendable] + next_ids[extendable]) * _HASH_FACTOR
    yield starts, hashes


def _log_frequencies(word_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield n-gram log frequencies for each length, estimated from benchmark repeats plus a unigram model."""
    cum_log_probs = np.cumsum(
        np.append(0, np.log(np.bincount(word_ids)[word_ids] / len(word_ids)))
    )
    for n, (starts, hashes) in enumerate(_hash_ngrams(word_ids), 1):
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        yield np.log(
            (counts[inverse] - 1) / len(word_ids)
            + np.exp(cum_log_probs[starts + n] - cum_log_probs[starts])
        )


def select_rare_ngrams(
    word_ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of ``counts`` non-overlapping n-grams per item, minimizing their maximum frequency.

    For a given frequency threshold, greedily taking the earliest-ending n-gram fits the most n-grams. Each item's
    threshold is found by binary search.
    """
    log_freqs = list(_log_frequencies(word_ids))
    offsets = sizes_to_offsets(lengths)
    ngram_offsets = sizes_to_offsets(counts)
    base = _MAX_NGRAM_LENGTH + 1

    def select_earliest_ngrams(thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        thresholds = np.repeat(thresholds, lengths)
        best = np.full(len(word_ids) + 2, (len(word_ids) + 1) * base)
        for length in range(_MAX_NGRAM_LENGTH, 0, -1):
            starts = np.flatnonzero(
                log_freqs[length - 1] <= thresholds[: len(log_freqs[length - 1])]
            )
            best[starts] = (starts + length) * base + length
        best = np.minimum.accumulate(best[::-1])[::-1]
        ngrams = np.empty(ngram_offsets[-1], np.int64)
        indices = ngram_offsets[:-1]
        last_indices = ngram_offsets[1:] - 1
        positions = offsets[:-1]
        while len(indices):
            ngrams[indices], active = best[positions], indices < last_indices
            indices = indices[active] + 1
            last_indices = last_indices[active]
            positions = best[positions[active]] // base
        return np.divmod(ngrams, base)

    low = np.full(len(lengths), -_MAX_NGRAM_LENGTH * np.log(len(word_ids) + 1))
    high = np.ones(len(lengths))
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        fits = select_earliest_ngrams(mid)[0][ngram_offsets[1:] - 1] <= offsets[1:]
        low = np.where(fits, low, mid)
        high = np.where(fits, mid, high)
    ends, sizes = select_earliest_ngrams(high)
    return ends - sizes, sizes


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // CHUNK_SIZE, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))


class _NgramIndex:
    """Hash index of the selected n-grams. A hash collision only costs an extra alignment."""

    def __init__(self, word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        hashes = np.empty(len(starts), np.uint64)
        for length, (_, ngram_hashes) in enumerate(_hash_ngrams(word_ids), 1):
            hashes[sizes == length] = ngram_hashes[starts[sizes == length]]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._starts = starts[order]
        self._lengths = set(sizes.tolist())

    @cached_property
    def _filter(self) -> np.ndarray:
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[self._hashes >> (64 - _FILTER_BITS)] = True
        return present

    def hits(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of n-gram hits in ``word_ids`` and in the benchmark, in chunks of bounded size."""
        positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for length, (starts, ngram_hashes) in enumerate(_hash_ngrams(word_ids), 1):
            if length in self._lengths:
                candidates = np.flatnonzero(
                    self._filter[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
                )
                positions.append(starts[candidates])
                hashes.append(ngram_hashes[candidates])
        order = np.argsort(positions := np.concatenate(positions), kind="stable")
        positions, hashes = positions[order], np.concatenate(hashes)[order]
        left, right = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        for chunk in _chunks(counts := right - left):
            yield np.repeat(positions[chunk], counts[chunk]), self._starts[
                expand_ranges(left[chunk], counts[chunk])
            ]


class ItemMatcher:
    """Find the closest passage in each text for every benchmark item that matches within the error budget."""

    def __init__(self, items: list[tuple[int | None, str]], rules: MatchRules):
        self.rules, self.vocabulary = rules, {}
        ids_by_sequence = defaultdict(set)
        for item_id, text in items:
            if words := normalized_words(text):
                sequence = tuple(
                    self.vocabulary.setdefault(word, len(self.vocabulary) + 1)
                    for word in words
                )
                ids_by_sequence[sequence].add(item_id)
        self.item_ids = [tuple(ids) for ids in ids_by_sequence.values()]
        self.symbols = np.array(
            [word_id for sequence in ids_by_sequence for word_id in sequence], np.uint32
        )
        self.lengths = np.array(
            [len(sequence) for sequence in ids_by_sequence], np.int64
        )
        self.offsets, self.budgets = (
            sizes_to_offsets(self.lengths),
            self.lengths * rules.max_error_percent // 100,
        )
        self.pieces = _NgramIndex(
            self.symbols,
            *select_rare_ngrams(self.symbols, self.lengths, self.budgets + 1),
        )

    @cached_property
    def _memo(self) -> WordCache:
        def encode_words(words: list[str]) -> list[list[int]]:
            return [
                [self.vocabulary.get(part, _OOV_ID) for part in normalized_words(word)]
                for word in words
            ]

        return WordCache(encode_words, pa.list_(pa.uint32()))

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        encoded = self._memo.joined_lists(texts)
        word_ids = encoded.values.to_numpy()
        text_offsets = encoded.offsets.to_numpy()
        best_matches = {}
        for text_idx, item_idx, start, end in self._regions(word_ids, text_offsets):
            pattern = self.symbols[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            region = word_ids[start:end]
            distances = edit_distances(pattern.tolist(), region.tolist())
            if (distance := min(distances)) <= self.budgets[item_idx]:
                last_idx = distances.index(distance)
                reversed_region = region[last_idx::-1][
                    : len(pattern) + distance
                ].tolist()
                size = (
                    edit_distances(pattern[::-1].tolist(), reversed_region).index(
                        distance
                    )
                    + 1
                )
                candidate = distance, start + last_idx + 1, size
                best_matches[text_idx, item_idx] = min(
                    candidate, best_matches.get((text_idx, item_idx), candidate)
                )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (distance, end, size) in best_matches.items():
            match = (
                distance,
                self.lengths[item_idx],
                end - size - text_offsets[text_idx],
                size,
            )
            matches[text_idx] += [
                (item_id, *match) for item_id in self.item_ids[item_idx]
            ]
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_MATCH_FIELDS, pa.int64())))
        )

    def _regions(
        self, word_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield text index, item index, start and end for regions with an n-gram hit and enough word overlap."""
        for hit_positions, ngram_starts in self.pieces.hits(word_ids):
            _, item_idx, starts, ends = regions = self._surroundings(
                hit_positions, ngram_starts, text_offsets
            )
            for chunk in _chunks(ends - starts + self.lengths[item_idx]):
                yield from regions[:, chunk][
                    :, self._has_enough_words(word_ids, *regions[1:, chunk])
                ].T.tolist()

    def _surroundings(
        self,
        hit_positions: np.ndarray,
        ngram_starts: np.ndarray,
        text_offsets: np.ndarray,
    ) -> np.ndarray:
        """Expand n-gram hits into candidate regions, merging those that overlap for the same text and item."""
        text_idx = np.searchsorted(text_offsets, hit_positions, "right") - 1
        item_idx = np.searchsorted(self.offsets, ngram_starts, "right") - 1
        relative_starts = ngram_starts - self.offsets[item_idx]
        lengths = self.lengths[item_idx]
        budgets = self.budgets[item_idx]
        starts = np.maximum(
            hit_positions - relative_starts - budgets, text_offsets[text_idx]
        )
        ends = np.minimum(
            hit_positions - relative_starts + lengths + budgets,
            text_offsets[text_idx + 1],
        )
        is_eligible = (lengths >= self.rules.min_item_words) | (
            lengths == np.diff(text_offsets)[text_idx]
        )
        regions = np.stack([text_idx, item_idx, starts, ends])[:, is_eligible]
        if not regions.size:
            return regions
        text_idx, item_idx, starts, ends = regions[:, np.lexsort(regions[::-1])]
        overlaps_previous = (
            (np.diff(text_idx) == 0)
            & (np.diff(item_idx) == 0)
            & (starts[1:] <= ends[:-1])
        )
        first_idx = np.flatnonzero(np.append(True, ~overlaps_previous))
        return np.stack(
            [
                text_idx[first_idx],
                item_idx[first_idx],
                starts[first_idx],
                np.maximum.reduceat(ends, first_idx),
            ]
        )

    def _has_enough_words(
        self, word_ids: np.ndarray, *regions: np.ndarray
    ) -> np.ndarray:
        """Check that the item words missing from each region fit the error budget, since each one costs an edit."""

        def pack_region_words(
            words: np.ndarray, region_starts: np.ndarray, sizes: np.ndarray
        ) -> pa.Array:
            return pa.array(
                np.repeat(np.arange(len(sizes)), sizes) << 32
                | words[expand_ranges(region_starts, sizes)]
            )

        item_idx, starts, ends = regions
        item_words = pack_region_words(
            self.symbols, self.offsets[item_idx], self.lengths[item_idx]
        )
        present = pc.is_in(
            item_words, pack_region_words(word_ids, starts, ends - starts)
        ).to_numpy(zero_copy_only=False)
        return sum_runs(~present, self.lengths[item_idx]) <= self.budgets[item_idx]


def _with_matches(
    rows: DataFrame, text: str, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Add an unsorted ``matches`` column with the benchmark matches in the column named by ``text``.

    A benchmark with multiple groups takes one scan per group, so that no worker holds two groups at once. Each scan
    materializes only its matches, deduplicated by text digest, and these are joined back at the end.
    """
    items = (
        benchmark.filter("text IS NOT NULL")
        .select(F.col("item_id").cast("bigint"), "text")
        .distinct()
    )
    n_groups = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / GROUP_BYTES
    )

    def build_matches_column(group: int) -> Column:
        group_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups)) == group
        ).collect()
        return map_texts(
            rows.sparkSession, text, ItemMatcher(group_items, rules), _MATCHES_SCHEMA
        )

    if n_groups == 1:
        return rows.withColumn("matches", build_matches_column(0))

    digest = F.unhex(F.sha2(text, 256))

    def materialize_matches(group: int) -> DataFrame:
        exploded = rows.withColumn("match", F.explode(build_matches_column(group)))
        return materialize_as_table(
            exploded.select(digest.alias("digest"), "match").distinct()
        )

    grouped = reduce(
        DataFrame.union, map(materialize_matches, range(n_groups))
    ).groupBy("digest")
    matches_by_digest = materialize_as_table(
        grouped.agg(F.collect_set("match").alias("matches"))
    )
    joined = join_skewed(
        rows.withColumn("digest", digest), matches_by_digest, ["digest"], "left"
    )
    return joined.withColumn("matches", F.coalesce("matches", F.array())).drop("digest")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each document, without shuffling text.

    ``documents`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Texts are compared as
    sequences of ``normalized_words``. Each match contains the item ID, its word-level edit ``distance`` to the
    document's closest passage, and that passage's span (zero-based ``first_word``, ``n_words``). Ties are broken by
    earliest end position, then shortest length.

    Texts of any length are searched in full, for items of any length unless ``rules`` sets a minimum. Texts and items
    that are null or contain no words never match, and an empty benchmark flags no documents. Duplicate items count
    once per ID, duplicate documents each produce a row, and null IDs are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    annotated = _with_matches(
        repartition_small_input(documents).select("doc_id", "text"),
        "text",
        benchmark,
        rules,
    )
    return annotated.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "sort_array(array_distinct(matches)) AS matches",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, preserving all input columns regardless of name."""
    annotated = _with_matches(
        repartition_small_input(documents).select(F.struct("*").alias("row")),
        "row.text",
        benchmark,
        rules,
    )
    return annotated.filter("size(matches) = 0").select("row.*")
