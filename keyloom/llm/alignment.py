"""Token alignment between two tokenizers, A and B, for cross-tokenizer distillation.

A text is split into groups at the byte offsets where both tokenizers end a token. A link pairs the last A token
and the last B token of a group.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.arrow import (
    list_sizes,
    map_batches,
    nest,
    factorize_pairs,
    split_by_weight,
    to_strings,
)
from keyloom.llm import batches
from keyloom.llm.batches import (
    to_byte_buffers,
    expand_ranges,
    sizes_to_offsets,
    sum_runs,
    from_byte_buffers,
)
from keyloom.llm.byte_tokens import ByteTokenizer
from keyloom.llm.tokenizing import pack
from keyloom.llm.words import WordCache, concat_list_groups, split_before_spaces
from keyloom.workspace import materialize_as_table

_FIELDS = ("a_ids", "b_ids", "a_ends", "b_ends", "byte_ends")
_LINK_TYPE = np.dtype("<u4")

# Search offsets in chunks of text small enough to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10


def _find_middle_boundary(
    a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the A and B indices of a shared boundary near the middle of each ``a_ends[low:high]``, or -1 if none.

    Offsets around the midpoint are looked up in B by binary search, doubling the radius until one matches.
    """
    mid = (low + high) // 2
    b_mid = np.searchsorted(b_ends, a_ends[mid])
    result = np.where(b_ends[b_mid] == a_ends[mid], [mid, b_mid], -1)
    pending = np.flatnonzero((result[0] < 0) & (high - low > 1))
    radius = 1
    while len(pending):
        starts = np.maximum(mid[pending] - radius, low[pending])
        sizes = np.minimum(mid[pending] + radius + 1, high[pending]) - starts
        a_indices = expand_ranges(starts, sizes)
        b_indices = np.searchsorted(b_ends, a_ends[a_indices])
        matches = np.flatnonzero(b_ends[b_indices] == a_ends[a_indices])
        interval_ids = np.repeat(pending, sizes)[matches]
        is_first = np.diff(interval_ids, prepend=-1) > 0
        result[:, interval_ids[is_first]] = (
            a_indices[matches[is_first]],
            b_indices[matches[is_first]],
        )
        pending = pending[
            (result[0, pending] < 0) & (sizes < high[pending] - low[pending])
        ]
        radius = 2 * radius
    return result


def find_shared_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of each group's last tokens, for concatenated texts of ``a_counts`` A tokens each.

    Intervals between shared boundaries are repeatedly split at a shared boundary near their midpoint, vectorized over
    all intervals at the same depth. An interval with no interior shared boundary is a group.
    """
    high = np.cumsum(a_counts)[a_counts > 0] - 1
    low = high + 1 - a_counts[a_counts > 0]
    a_to_b = np.full(len(a_ends), -1)
    a_to_b[high] = np.searchsorted(b_ends, a_ends[high])
    while (is_splittable := low < high).any():
        low = low[is_splittable]
        high = high[is_splittable]
        a_split, b_split = _find_middle_boundary(a_ends, b_ends, low, high)
        has_boundary = a_split >= 0
        low = low[has_boundary]
        a_split = a_split[has_boundary]
        high = high[has_boundary]
        a_to_b[a_split] = b_split[has_boundary]
        low = np.column_stack([low, a_split + 1]).ravel()
        high = np.column_stack([a_split, high]).ravel()
    a_boundaries = np.flatnonzero(a_to_b >= 0)
    return a_boundaries, a_to_b[a_boundaries]


class _TokenizedTexts(NamedTuple):
    """A tokenized batch: each text's first token index, each token's end byte offset, and the decoded texts."""

    firsts: np.ndarray
    ends: np.ndarray
    texts: pa.BinaryArray


def _spell(ids: pa.ListArray, spellings: pa.BinaryArray) -> _TokenizedTexts:
    data, byte_offsets = to_byte_buffers(spellings.take(ids.flatten()))
    text_offsets = sizes_to_offsets(list_sizes(ids))
    return _TokenizedTexts(
        text_offsets,
        byte_offsets[1:],
        from_byte_buffers(data, byte_offsets[text_offsets], pa.binary()),
    )


class Aligner:
    """Aligns the tokens from tokenizers ``a`` and ``b`` after prefixing each text with a space."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self.a, self.b = a, b
        self._spellings = [
            pa.array(tokenizer.spellings, pa.binary()) for tokenizer in (a, b)
        ]

    def __call__(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        for text_slice in batches.iter_text_slices(texts):
            prefixed = pc.if_else(
                pc.equal(text_slice, ""),
                text_slice,
                pc.binary_join_element_wise(" ", text_slice, ""),
            )
            encoded = pa.record_batch(
                [prefixed.cast(pa.binary()), *self._ids(prefixed)], ["text", "a", "b"]
            )
            for chunk in split_by_weight(
                encoded, pc.binary_length(prefixed).to_numpy(), _CHUNK_BYTES
            ):
                yield self._align(*chunk.columns)

    def _encode(self, texts: list[str]) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [self.a.encode(texts), self.b.encode(texts)], ["a", "b"]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode, self._encode([]).type)

    def _ids(self, texts: pa.StringArray) -> list[pa.ListArray]:
        if not (self.a.by_spaced_word and self.b.by_spaced_word):
            return self._encode(to_strings(texts)).flatten()
        words, counts = split_before_spaces(texts)
        return [
            concat_list_groups(ids_per_word, counts)
            for ids_per_word in self._memo.values(words).flatten()
        ]

    def _align(self, texts: pa.BinaryArray, *ids: pa.ListArray) -> pa.StructArray:
        a, b = map(_spell, ids, self._spellings)
        if (
            is_lossless := pc.and_(pc.equal(a.texts, texts), pc.equal(b.texts, texts))
        ).false_count:
            ids = [
                pc.if_else(is_lossless, token_ids, pa.scalar([], token_ids.type))
                for token_ids in ids
            ]
            a, b = map(_spell, ids, self._spellings)
        a_boundaries, b_boundaries = find_shared_boundaries(
            a.ends, b.ends, np.diff(a.firsts)
        )
        n_groups = np.diff(np.searchsorted(a_boundaries, a.firsts))
        ends = [
            (a_boundaries + 1, a.firsts),
            (b_boundaries + 1, b.firsts),
            (a.ends[a_boundaries], to_byte_buffers(a.texts)[1]),
        ]
        relative_ends = (
            nest(
                (offsets - np.repeat(starts[:-1], n_groups)).astype(np.int32), n_groups
            )
            for offsets, starts in ends
        )
        return pa.StructArray.from_arrays([*ids, *relative_ends], _FIELDS)


def align_tokens(documents: DataFrame, aligner: Aligner) -> DataFrame:
    """Return ``doc_id`` and the ``alignment`` of each space-prefixed ``text``. Alignment itself needs no shuffle.

    An alignment holds the full ``a_ids`` and ``b_ids``. Its ``a_ends``, ``b_ends`` and ``byte_ends`` hold each group's
    exclusive end offset in A tokens, B tokens and bytes.

    All five arrays are empty if the text is null, empty, or does not round-trip byte for byte through both tokenizers.
    Long texts are not truncated. Each input row produces one output row, including duplicate rows and rows with
    duplicate or null IDs. Other columns are ignored.
    """
    fields = ", ".join(f"{name}: array<int>" for name in _FIELDS)
    alignment = batches.stream_values(
        documents.sparkSession,
        batches.sanitize_text("text"),
        aligner,
        f"struct<{fields}>",
    )
    return batches.repartition_small_input(documents).select(
        "doc_id", alignment.alias("alignment")
    )


def _flatten_groups(
    ids: pa.ListArray, ends: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one tokenizer's IDs flattened across alignments, and each group's end offset in that array."""
    base_offsets = np.repeat(sizes_to_offsets(list_sizes(ids))[:-1], list_sizes(ends))
    return ids.flatten().to_numpy(), ends.flatten().to_numpy() + base_offsets


def _build_group_lists(alignments: pa.StructArray) -> Iterator[pa.ListArray]:
    a_ids, b_ids, a_ends, b_ends, byte_ends = alignments.flatten()
    grouped_ids = [
        nest(ids, np.diff(ends, prepend=0))
        for ids, ends in map(_flatten_groups, (a_ids, b_ids), (a_ends, b_ends))
    ]
    n_groups = list_sizes(byte_ends)
    ends = byte_ends.flatten().to_numpy()
    group_indices = expand_ranges(np.zeros_like(n_groups), n_groups)
    columns = [
        group_indices,
        np.where(group_indices > 0, np.roll(ends, 1), 0),
        ends,
        *grouped_ids,
    ]
    yield nest(
        pa.StructArray.from_arrays(
            columns, ["group_no", "start_byte", "end_byte", "a_ids", "b_ids"]
        ),
        n_groups,
    )


def alignment_groups(alignments: DataFrame) -> DataFrame:
    """Explode to one row per group: ``doc_id``, 0-based ``group_no``, ``start_byte``, ``end_byte``, ``a_ids``, ``b_ids``."""
    result_type = "array<struct<group_no: int, start_byte: int, end_byte: int, a_ids: array<int>, b_ids: array<int>>>"
    groups = batches.stream_values(
        alignments.sparkSession, F.col("alignment"), _build_group_lists, result_type
    )
    return alignments.select("doc_id", F.inline_outer(groups)).dropna(subset="group_no")


def _count_links(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    a_ids, b_ids, a_ends, b_ends, _ = batch["alignment"].flatten()
    a_last, b_last = (
        ids[ends - 1]
        for ids, ends in map(_flatten_groups, (a_ids, b_ids), (a_ends, b_ends))
    )
    pair_codes, unique_indices = factorize_pairs(a_last, b_last)
    yield pa.record_batch(
        {
            "a_id": a_last[unique_indices],
            "b_id": b_last[unique_indices],
            "count": np.bincount(pair_codes),
        }
    )


def link_counts(alignments: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``a_id`` and ``b_id``, forming a translation table between the vocabularies.

    Links are pre-aggregated per batch rather than exploded into rows. Empty alignments contribute nothing.
    """
    schema = StructType.fromDDL("a_id int, b_id int, count bigint")
    partial_counts = map_batches(alignments.select("alignment"), _count_links, schema)
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def _find_suffix_pairs(
    vocab: list[bytes], suffix_vocab: list[bytes]
) -> list[tuple[int, int]]:
    ids_by_token = defaultdict(list)
    for token_id, token in enumerate(suffix_vocab):
        ids_by_token[token].append(token_id)
    suffixes = (
        (token_id, token[start:])
        for token_id, token in enumerate(vocab)
        for start in range(len(token))
    )
    return [
        (token_id, suffix_id)
        for token_id, suffix in suffixes
        for suffix_id in ids_by_token.get(suffix, ())
    ]


class _AlignmentSummarizer:
    """Summarizes each alignment as token and group counts, a hash of its groups, and each link's ID pair index.

    When two tokens end at the same offset, one is a suffix of the other. The possible pairs can therefore be
    precomputed from the vocabularies, and there is roughly one pair per byte of their tokens.
    """

    def __init__(self, a: list[bytes], b: list[bytes]):
        pairs = np.array(
            _find_suffix_pairs(a, b)
            + [pair[::-1] for pair in _find_suffix_pairs(b, a)],
            np.int64,
        ).reshape(-1, 2)
        self._id_count = max(len(a), len(b))
        self._pairs = pa.array(np.unique(pairs[:, 0] * self._id_count + pairs[:, 1]))
        self.b_id_of_pair = self._pairs.to_numpy() % self._id_count

    def __call__(self, alignments: pa.StructArray) -> Iterator[pa.StructArray]:
        a_ids, b_ids, a_ends, b_ends, _ = alignments.flatten()
        a_counts, b_counts, n_groups = map(list_sizes, (a_ids, b_ids, a_ends))
        (a_ids, a_ends), (b_ids, b_ends) = _flatten_groups(
            a_ids, a_ends
        ), _flatten_groups(b_ids, b_ends)
        pair_indices = pc.index_in(
            a_ids[a_ends - 1].astype(np.int64) * self._id_count + b_ids[b_ends - 1],
            self._pairs,
        )
        hashes = self._hashes(
            a_ids, b_ids, np.column_stack([a_ends, b_ends]), a_counts + b_counts
        )
        columns = [
            a_counts,
            b_counts,
            n_groups,
            hashes,
            pack(pair_indices.to_numpy().view(_LINK_TYPE), n_groups),
        ]
        yield pa.StructArray.from_arrays(
            columns, ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
        )

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of decimal IDs with each delimiter: ``,`` (mid-group), ``|`` (last A) and ``;`` (last B)."""
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(self._id_count)
                for delimiter in ",|;"
            ]
        )

    def _hashes(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        ends: np.ndarray,
        token_counts: np.ndarray,
    ) -> list[str]:
        run_lengths = np.diff(ends, axis=0, prepend=0).ravel()
        is_b = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        run_ends = np.cumsum(run_lengths) - 1
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = 3 * a_ids, 3 * b_ids
        lookup_indices[run_ends[::2]] += 1
        lookup_indices[run_ends[1::2]] += 2
        serialized, offsets = to_byte_buffers(self._numerals.take(lookup_indices))
        spans = pairwise(offsets[sizes_to_offsets(token_counts)].tolist())
        return [
            (
                hashlib.sha256(serialized[start : end - 1]).hexdigest()
                if start < end
                else ""
            )
            for start, end in spans
        ]


def _unpack_links(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(values.cast(pa.binary()))
    return data.view(_LINK_TYPE), np.diff(offsets) // _LINK_TYPE.itemsize


def _compute_link_stats(
    counts: np.ndarray, is_best: np.ndarray, values: pa.Array
) -> Iterator[pa.StructArray]:
    links, sizes = _unpack_links(values)
    stats = [sizes, sum_runs(is_best[links], sizes), sum_runs(counts[links], sizes)]
    yield pa.StructArray.from_arrays(stats, ["n_links", "n_best", "count_sum"])


def describe_alignments(alignments: DataFrame, aligner: Aligner) -> DataFrame:
    """Return token and group counts, link frequency statistics and a group hash for each row of ``align_tokens``.

    A link's count is the corpus-wide frequency of its ID pair. ``count_sum`` sums these counts, and ``n_best`` is the
    number of links with the highest count for their B ID, including ties. ``groups_sha256`` hashes the decimal IDs
    serialized as ``a1,a2|b1;a3|b2,b3``. Rows without tokens get zeros and an empty hash. Empty input returns no rows.
    """
    spark = alignments.sparkSession
    summarizer = _AlignmentSummarizer(aligner.a.spellings, aligner.b.spellings)
    fields = "n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string, links: binary"
    summary = batches.stream_values(
        spark, F.col("alignment"), summarizer, f"struct<{fields}>"
    ).alias("digest")
    summaries = materialize_as_table(
        alignments.select("doc_id", summary).select("doc_id", "digest.*"),
        compression="zstd",
    )

    b_ids = summarizer.b_id_of_pair
    n_pairs = len(summarizer.b_id_of_pair)
    counts = batches.sum_counters(
        summaries.select("links"),
        lambda batch: np.bincount(_unpack_links(batch["links"])[0], minlength=n_pairs),
        n_pairs,
    )
    max_counts = np.zeros(len(aligner.b.spellings), np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    stats_fn = partial(_compute_link_stats, counts, counts == max_counts[b_ids])
    fields = "n_links: bigint, n_best: bigint, count_sum: bigint"
    with_stats = summaries.withColumn(
        "usual",
        batches.stream_values(spark, F.col("links"), stats_fn, f"struct<{fields}>"),
    )
    return with_stats.select(
        "doc_id", "n_a", "n_b", "n_groups", "usual.*", "groups_sha256"
    )
