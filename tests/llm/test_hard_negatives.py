"""Test hard negative mining against brute-force scoring of all pairs in pure Python."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.llm import hard_negatives, segment_search
from keyloom.llm.hard_negatives import MiningSettings, mine_hard_negatives
from keyloom.llm.segment_search import VectorBlock
from tests.llm.corpus import frame, with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def reference_triples(rows, rules):
    valid_rows = [
        (vec_id, [math.floor(rules.scale * value) for value in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 3 == 0
    ):
        others = (row for row in valid_rows if row[0] != anchor_id)
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in others
        )
        for cost, positive_id, _ in [row for row in ranked if row[2] == anchor_label][
            : rules.positives
        ]:
            in_band = (
                row
                for row in ranked
                if rules.min_percent * cost >= 100 * row[0] >= rules.max_percent * cost
            )
            for rank, row in enumerate(
                [row for row in in_band if row[2] != anchor_label][: rules.negatives], 1
            ):
                yield anchor_id, positive_id, rank, row[1], -cost, -row[0]


def make_edge_case_embeddings():
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.gauss(0, 0.3) for _ in range(11)], rng.choice("aabc"))
        for vec_id in range(-9, 150)
    ]
    rows += [(vec_id, rows[0][1], rng.choice("ab")) for vec_id in range(200, 280)]
    rows += [
        (300, None, "a"),
        (303, [1.0, None], "a"),
        (306, [math.nan], "b"),
        (309, [-math.inf], "b"),
    ]
    rows += [
        (312, rows[1][1], None),
        (None, rows[1][1], "a"),
        (315, [], "a"),
        (318, [0.0] * 11, "b"),
    ]
    rows += [
        (321, [0.5], "c"),
        (324, rows[2][1], "alone"),
        (327, [0.9], "opposed"),
        (328, [-0.9], "opposed"),
    ]
    return rows + rows[3:9]


def block(vectors):
    return VectorBlock.of(
        np.arange(len(vectors)), np.zeros(len(vectors)), np.array(vectors, np.int64)
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 70), st.sampled_from([1, 300, 1 << 26]), st.integers(0, 1000))
def test_pruning_bounds_contain_exact_score(dimensions, magnitude, seed):
    vectors = np.random.default_rng(seed).integers(
        -magnitude, magnitude + 1, (12, dimensions)
    )
    vectors[1], vectors[2], vectors[3] = vectors[0], -vectors[0], magnitude
    anchors = block(vectors)
    candidates = block(vectors[:1])
    pairs = np.arange(12)
    scores = vectors @ vectors[0]
    assert (
        segment_search.surviving_pairs(
            anchors, candidates, pairs, scores, scores
        ).tolist()
        == pairs.tolist()
    )
    assert (
        segment_search.exact_scores(anchors, candidates, pairs).tolist()
        == scores.tolist()
    )


def test_each_level_prunes_more_pairs():
    rng = np.random.default_rng(0)
    candidates = block(
        np.cumsum(rng.integers(-9, 10, (2000, 64)), axis=1)
        + rng.integers(-30, 31, (2000, 64))
    )
    anchors = block(candidates.vectors[:20])
    low, high = np.quantile(anchors.vectors @ candidates.vectors.T, [0.9, 0.91], axis=1)
    n_remaining = [
        len(
            segment_search.surviving_pairs(
                anchors._replace(levels=levels),
                candidates,
                np.arange(40_000),
                low,
                high,
            )
        )
        for levels in (anchors.levels[:1], anchors.levels[:2], anchors.levels)
    ]
    assert 20_000 > n_remaining[0] > n_remaining[1] > n_remaining[2] >= 400


@pytest.mark.parametrize("same_label", [False, True])
def test_search_over_many_blocks_breaks_ties_by_id(same_label):
    rng = np.random.default_rng(1)
    ids, labels, vectors = candidates = (
        rng.permutation(3000),
        rng.integers(0, 2, 3000),
        rng.integers(-2, 3, (3000, 6)),
    )
    band_counts = rng.integers(1, 4, 150)
    bands = np.sort(rng.integers(-15, 16, (band_counts.sum(), 2)))
    band_anchors = np.repeat(np.arange(150), band_counts)
    expected = []
    for band, (anchor, (low, high)) in enumerate(zip(band_anchors, bands)):
        scores = vectors @ vectors[anchor]
        is_eligible = ((labels == labels[anchor]) == same_label) & (ids != ids[anchor])
        in_band = is_eligible & (scores >= low) & (scores <= high)
        expected += [
            [band, -cost, vec_id]
            for cost, vec_id in sorted(zip(-scores[in_band], ids[in_band]))[:3]
        ]
    anchors = tuple(column[:150] for column in candidates)
    assert (
        segment_search.search_bands(
            anchors, band_counts, bands, candidates, same_label, 3
        ).T.tolist()
        == expected
    )


def test_positive_search_skips_blocks_without_matching_label(monkeypatch):
    rng = np.random.default_rng(2)
    prune = segment_search.surviving_pairs
    calls = []
    monkeypatch.setattr(
        segment_search, "surviving_pairs", lambda *args: calls.append(1) or prune(*args)
    )
    candidates = (
        np.arange(10_240),
        np.arange(10_240) % 10,
        rng.integers(-9, 10, (10_240, 4)),
    )
    anchors = tuple(column[:1280] for column in candidates)
    bands = np.tile([-999, 999], (1280, 1))
    assert segment_search.search_bands(
        anchors, np.ones(1280, int), bands, candidates, True, 2
    ).shape == (3, 2560)
    assert len(calls) == 10


def test_raises_when_scores_may_overflow():
    with pytest.raises(OverflowError):
        segment_search.exact_scores(
            block([[1 << 40]]), block([[1 << 40]]), np.arange(1)
        )


@pytest.mark.parametrize(
    ("rules", "components"),
    [
        (MiningSettings(), 1 << 22),
        (MiningSettings(3, 2, 6, 0, 100), 500),
        (MiningSettings(scale=1 << 29), 1 << 22),
    ],
    ids=["usual", "ties in many tiles", "beyond doubles"],
)
def test_triples_match_all_pairs_reference(spark, monkeypatch, rules, components):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", components)
    rows = make_edge_case_embeddings()
    extra_columns = {
        name: F.lit(name)
        for name in ("id", "vector", "is_anchor", "bands", "score", "rank")
    }
    embeddings_df = with_conflicting_columns(frame(spark, rows, SCHEMA)).withColumns(
        extra_columns
    )
    expected = list(reference_triples(rows, rules))
    assert len(expected) > 500
    assert_same_rows(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % 3 == 0, rules), expected
    )


@pytest.mark.parametrize("extremes", [(-128, 127), (-129, 1), (-1, 1 << 15)])
def test_preserves_components_at_integer_type_boundaries(spark, extremes):
    rng = random.Random(1)
    rules = MiningSettings(scale=1, min_percent=0, max_percent=100)
    rows = [
        (
            vec_id,
            [float(rng.choice([*extremes, 0])) for _ in range(5)],
            rng.choice("ab"),
        )
        for vec_id in range(30)
    ]
    triples_df = mine_hard_negatives(
        frame(spark, rows, SCHEMA), F.col("vec_id") % 3 == 0, rules
    )
    assert_same_rows(triples_df, reference_triples(rows, rules))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "a")], [(3, [1.0], "a"), (4, [1.0], "b")]]
)
def test_returns_no_triples_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            frame(spark, rows, SCHEMA), F.col("vec_id") % 3 == 0
        ).collect()
        == []
    )
