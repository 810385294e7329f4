"""Test approximate jobs against exact counts and brute-force searches."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyloom.functions import arrow
from keyloom.functions.vectors import normalize_rows
from keyloom.plans import estimates
from keyloom.workspace import materialize_as_table
from tests.brute_force import language
from tests.brute_force.jobs import ExpectedResults, grouped
from tests.support import collect_rows


@pytest.fixture(params=["odd_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def source_windows(data_dir):
    rows = pq.read_table(f"{data_dir}/source_texts.parquet").to_pylist()
    return [
        (row["feed"], language.length(ngram), ngram)
        for row in rows
        for ngram in language.windows(row["text"])
    ]


def phrase_vectors(data_dir):
    return {
        phrase: np.array(vector)
        for phrase, _, vector in ExpectedResults(data_dir).embed_phrases()
    }


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact = grouped((window[:2], window[2]) for window in source_windows(data))
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_distinct_ngrams(spark, data))
    }
    assert actual.keys() == exact.keys()
    for key, (window_count, estimate) in actual.items():
        assert 1 <= estimate <= window_count == len(exact[key])
        assert estimate == pytest.approx(len(set(exact[key])), rel=0.05, abs=2)


@pytest.mark.parametrize("one_in", [50, 2000])
def test_frequent_ngram_counts_are_within_error_bound(spark, data, configure, one_in):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    counts = Counter(window[1:] for window in source_windows(data))
    totals = Counter(length for length, _ in counts.elements())
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_frequent_ngrams(spark, data, one_in))
    }
    assert {
        key for key, count in counts.items() if count * one_in >= totals[key[0]]
    } <= actual.keys()
    for key, (estimate, window_count) in actual.items():
        assert window_count == totals[key[0]]
        assert 0 <= counts[key] - estimate <= window_count / (2 * one_in) <= counts[key]


def test_approx_quantiles_are_within_rank_error_bound(spark, data):
    scores = grouped((row[0], row[4]) for row in ExpectedResults(data).score_phrases())
    actual = collect_rows(estimates.approx_score_quantiles(spark, data))
    assert {row[:3] for row in actual} == {
        (corpus, len(values), max(values)) for corpus, values in scores.items()
    }
    for corpus, count, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, score in enumerate(sorted(scores[corpus]), 1)
                if score == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def make_nodes_df(spark, vectors):
    table = pa.table(
        {"meaning": range(len(vectors)), "unit_vector": arrow.from_matrix(vectors)}
    )
    return materialize_as_table(
        spark.createDataFrame(table).selectExpr("*", "0d AS priority")
    )


def brute_force_recall(edges_df, vectors):
    """Compute recall@5 by brute force, on different nodes from those the search uses to estimate its own recall."""
    cutoffs = np.sort(vectors[:300] @ vectors.T)[:, -6]
    edges = collect_rows(
        edges_df.filter("meaning < 300").select("meaning", "partner").distinct()
    )
    return (
        sum(
            vectors[src] @ vectors[dst] >= cutoffs[src] - 1e-6
            for src, dst in edges
            if src != dst
        )
        / 1500
    )
