"""Tests for packing synthetic texts, checked against full-text tokenization, brute force and best-fit decreasing."""

import bisect
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.llm import jobs, length_patterns, packing
from keyloom.llm.tokenizing import DocumentEncoder, tokenizer_file
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.losses import MULTI_WAVE_SETTINGS, losing_shuffles

TOKENIZER_FILE = tokenizer_file(jobs.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
ENCODER = DocumentEncoder(TOKENIZER_FILE, 2)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def build_and_check_plan(lengths, capacity):
    plan = length_patterns.plan_patterns(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    assert all(0 < sum(pattern) <= capacity for pattern in plan)
    assert Counter(itertools.chain.from_iterable(plan.elements())) == Counter(lengths)
    return plan


def count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, total = itertools.accumulate(
            (length for _, length in pieces), initial=0
        )
        assert [offset for offset, _ in pieces] == offsets and total <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_tokenization(texts):
    ids, token_counts = ENCODER.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(token_counts))[:-1]
    ] == list(map(ids_of, texts))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=60), st.just(capacity)
        )
    )
)
def test_plan_includes_each_piece_exactly_once(case):
    build_and_check_plan(*case)


def test_enumerates_all_patterns_that_fill_a_sequence():
    expected = {
        pattern
        for pattern in itertools.combinations_with_replacement(range(30, -1, -1), 3)
        if sum(pattern) == 30
    }
    assert sorted(
        map(tuple, length_patterns.enumerate_patterns(np.array([0] + [3] * 30)).T)
    ) == sorted(expected)


def test_fit_reconstructs_histogram_generated_from_full_patterns():
    patterns = length_patterns.enumerate_patterns(np.array([0] + [3] * 40))
    true_repeats = np.random.default_rng(0).integers(0, 1000, patterns.shape[1])
    histogram = np.bincount(patterns.ravel(), np.tile(true_repeats, 3))
    repeats = length_patterns.fit_repeats(
        patterns, histogram, np.zeros(len(true_repeats)), 2000
    )
    assert repeats.min() >= 0
    assert np.bincount(patterns.ravel(), np.tile(repeats, 3))[1:] == pytest.approx(
        histogram[1:], abs=0.5
    )


@pytest.mark.parametrize(
    "lengths",
    [
        np.random.default_rng(1).normal(85, 10, 6000),
        np.random.default_rng(2).lognormal(4.6, 0.9, 6000) % 256,
        np.random.default_rng(3).lognormal(2.5, 0.8, 6000),
        np.append(np.random.default_rng(4).uniform(1, 256, 4000), [100] * 2000),
    ],
    ids=["thirds", "prose", "short", "copies"],
)
def test_plan_is_as_efficient_as_best_fit_decreasing(lengths):
    lengths = np.clip(lengths, 1, 256).astype(int).tolist()
    assert build_and_check_plan(lengths, 256).total() <= 1.002 * best_fit_decreasing(
        lengths, 256
    )


def test_fit_finds_triples_missed_by_greedy_packing():
    lengths = np.random.default_rng(1).normal(85, 10, 6000).astype(int).tolist()
    fitted_patterns = length_patterns.round_fitted_patterns(
        np.bincount(lengths, minlength=257).tolist()
    )
    assert fitted_patterns.total() > 0.95 * sum(lengths) / 256
    assert (
        build_and_check_plan(lengths, 256).total()
        < 1.01 * sum(lengths) / 256
        < 0.97 * best_fit_decreasing(lengths, 256)
    )


@pytest.mark.parametrize("capacity", [1, 100, 2500])
def test_offsets_are_contiguous_with_skewed_and_invalid_lengths(spark, capacity):
    lengths = [
        *np.random.default_rng(0).integers(1, capacity + 1, 600).tolist(),
        *[-(-capacity // 3)] * 300,
    ]
    invalid_lengths = [None, 0, -1, capacity + 1]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"length": lengths + invalid_lengths}))
    ).repartition(5)
    extra_columns = {
        name: F.lit(name)
        for name in ("task", "number", "shift", "offset", "sequence_id")
    }
    packed = packing.pack_pieces(pieces_df.withColumns(extra_columns), capacity)
    assert packed.columns == [
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "task",
        "number",
        "shift",
        "sequence_id",
        "offset",
    ]
    packed = packed.collect()
    assert Counter(row.length for row in packed if row.sequence_id is None) == Counter(
        invalid_lengths
    )
    packed = [row for row in packed if row.sequence_id is not None]
    assert Counter(row.length for row in packed) == Counter(lengths)
    assert count_sequences(packed, capacity) <= 1.01 * best_fit_decreasing(
        lengths, capacity
    )


def test_documents_round_trip_through_written_sequences(spark, tmp_path):
    boundary_rows = [(40 + size, " a" * size, "a") for size in (62, 63, 64, 127)]
    rows = (
        make_edge_case_documents()
        + boundary_rows
        + [(200 + seed, prose(seed, seed), "a") for seed in range(40)]
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_rows = jobs.packed_pieces(
        spark, str(tmp_path), f"{tmp_path}/sequences", capacity=64
    ).collect()

    expected = []
    for doc_id, ids in (
        (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text, _ in rows
    ):
        spans = itertools.pairwise([0, *range(len(ids), 0, -64)[::-1]])
        expected += [
            (doc_id, i, start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(spans)
        ]
    checksums = Counter(
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in expected
    )
    assert Counter(tuple(row[:5]) for row in packed_rows) == checksums

    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 64)
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert (
            zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
            == piece.ids_crc32
        )
        end_offsets = zip(sequence.doc_ids, itertools.accumulate(sequence.lengths))
        assert (piece.doc_id, piece.offset + piece.length) in end_offsets


def test_packing_has_no_gaps_or_overlaps_after_shuffle_loss(spark, configure):
    configure(MULTI_WAVE_SETTINGS)
    pieces_df = (
        spark.range(0, 9000, 1, 1)
        .selectExpr("id", "id % 50 + 1 AS length")
        .repartition(12)
    )
    with losing_shuffles(spark):
        packed_rows = packing.pack_pieces(pieces_df, 50).collect()
    assert sorted(row.id for row in packed_rows) == list(range(9000))
    assert count_sequences(packed_rows, 50) <= 9000 * 25.5 / 50 + 2
