"""Check task-local counting and scoring of small corpora against reference results, also when mixed with large ones."""

import re

import pytest
from pyspark.sql import functions as F

from keyloom.cli import jobs
from keyloom.config import Settings
from keyloom.models import word_list
from keyloom.operators import extraction, manifests, metrics, ngrams, scoring
from keyloom.plans.manifests import read_folder_documents
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.tables import Table
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def shuffled_columns(capsys):
    def get_exchange_inputs(df):
        df.explain("formatted")
        return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)

    return get_exchange_inputs


@pytest.fixture(scope="module")
def largest_corpus(spark, odd_data):
    sizes_df = (
        read_folder_documents(spark, odd_data)
        .groupBy("corpus_id")
        .agg(F.expr(ngrams.TEXT_BYTES))
    )
    return max(size for _, size in sizes_df.collect())


@pytest.fixture
def mixed_sizes(monkeypatch, largest_corpus):
    """Set size thresholds so that some corpora are classified as small and others as large."""
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", largest_corpus // 4)
    monkeypatch.setattr(scoring, "MAX_GATHERED_NGRAMS", 150)


@pytest.mark.parametrize("all_fit", [True, False])
def test_only_large_corpora_shuffle_ngram_windows(
    spark, odd_data, expected, monkeypatch, shuffled_columns, largest_corpus, all_fit
):
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", largest_corpus - (not all_fit))
    counts_df = jobs()["ngram_window_counts"](spark, odd_data)
    assert (
        any("ngram#" in columns for columns in shuffled_columns(counts_df)) != all_fit
    )
    assert_same_rows(counts_df, expected("ngram_window_counts"))


@pytest.mark.parametrize("broadcast_words", [1, 200_000])
def test_small_corpora_are_aggregated_without_shuffling_ngrams(
    spark, odd_data, monkeypatch, shuffled_columns, largest_corpus, broadcast_words
):
    monkeypatch.setattr(word_list, "MAX_BROADCAST_WORDS", broadcast_words)
    documents_df = read_folder_documents(spark, odd_data).select(
        "corpus_id", "object_key", "text"
    )
    edge_cases_df = spark.createDataFrame(
        [("no", "a", None), ("half", "b", None), ("half", "c", "mill")],
        documents_df.schema,
    )
    manifest_df = manifests.object_manifest(
        documents_df.union(edge_cases_df), ["corpus_id"]
    )
    args = manifest_df, ["corpus_id"], read_model(spark, odd_data), Settings()
    expected_rows = collect_rows(metrics.manifest_totals(*args))
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", largest_corpus)
    totals_df = metrics.manifest_totals(*args)
    assert not any("ngram#" in columns for columns in shuffled_columns(totals_df))
    assert_same_rows(totals_df, expected_rows)


def test_pattern_error_fails_only_the_affected_small_corpus(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", 100)
    rows = [
        ("bad", 1, 1, "mill " * 10, 10, r"(.*)(.*)(.*)(.*)(.*)\1\2\3\4\5x"),
        ("good", 1, 1, "mill", 10, ""),
    ]
    schema = "corpus_id string, part int, position int, text string, max_length int, pos_pattern string"
    args = (
        spark.createDataFrame(rows, schema),
        ["corpus_id"],
        read_model(spark, odd_data),
        None,
    )
    error_row, valid_row = sorted(
        collect_rows(metrics.manifest_totals(*args, report_errors=True))
    )
    assert (
        error_row[:2] == ("bad", 0)
        and "too many steps" in error_row[2]
        and error_row[3:] == (None, 1.0)
    )
    assert valid_row == ("good", 1, "mill", 1, pytest.approx(1))


@pytest.mark.parametrize("batch_rows", [1, 5, 10_000])
def test_small_corpora_are_scored_without_shuffling_words(
    spark, monkeypatch, configure, shuffled_columns, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    unigrams = [
        (1, "a", 2**40, 0.5),
        (1, "b", 3, None),
        (1, "c", None, 0.1),
        (1, None, 1, 0.1),
        (1, "a  b", 1, 0.2),
    ]
    phrases = [
        (2, ngram, freq, 0.3)
        for ngram, freq in [
            ("a b", 3),
            ("b a", 4),
            ("a c", 1),
            ("a d", 1),
            ("a a", None),
        ]
    ]
    phrases += [(2, " ", 1, 0.3), (2, None, 1, 0.3), (3, "b\u00a0b\x1fa", 2, 0.3)]
    rows = [(corpus, *row) for corpus in ("x", "y", None) for row in unigrams + phrases]
    rows += [("no words", *row) for row in phrases] + [
        ("only words", *unigrams[0]),
        ("y", 1, "d", 7, None),
    ]
    totals_df = spark.createDataFrame(rows, layouts.FREQUENCIES.schema)
    expected_rows = collect_rows(scoring.score_ngrams(totals_df, ["corpus_id"]))
    monkeypatch.setattr(scoring, "MAX_GATHERED_NGRAMS", 20)
    scores_df = scoring.score_ngrams(totals_df, ["corpus_id"])
    [exchange_input] = shuffled_columns(scores_df)
    assert "word#" not in exchange_input
    assert_same_rows(scores_df, expected_rows)


def test_requests_with_mixed_corpus_sizes(spark, odd_data, expected, mixed_sizes):
    assert_same_rows(
        jobs()["run_corpus_requests"](spark, odd_data), expected("run_corpus_requests")
    )


def test_staged_build_aggregates_small_parts_within_tasks(
    spark, odd_data, expected, mixed_sizes, monkeypatch
):
    gathered_totals = metrics.gathered_totals
    row_counts = []
    monkeypatch.setattr(
        metrics,
        "gathered_totals",
        lambda *args: row_counts.append(args[0].count()) or gathered_totals(*args),
    )
    assert_same_rows(
        jobs()["build_corpora_in_stages"](spark, odd_data),
        expected("build_corpora_in_stages"),
    )
    assert 0 < sum(row_counts) <= read_folder_documents(spark, odd_data).count()


def test_phrase_hierarchy_with_mixed_corpus_sizes(
    spark, odd_data, expected, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_GATHERED_NGRAMS", 50)
    assert_same_rows(
        jobs()["build_phrase_hierarchy"](spark, odd_data),
        expected("build_phrase_hierarchy"),
    )


def test_refresh_with_mixed_corpus_sizes(spark, odd_data, expected, mixed_sizes):
    assert_same_rows(
        jobs()["refresh_changed_corpora"](spark, odd_data),
        expected("refresh_changed_corpora"),
    )


def test_index_with_mixed_corpus_sizes(spark, odd_data, expected, mixed_sizes):
    assert_same_rows(
        jobs()["index_documents_by_keyphrase"](spark, odd_data),
        expected("index_documents_by_keyphrase"),
    )


def test_small_corpora_are_aggregated_and_scored_in_same_task(
    spark, odd_data, monkeypatch, shuffled_columns, largest_corpus
):
    documents_df = read_folder_documents(spark, odd_data).select(
        "corpus_id", "object_key", "text"
    )
    edge_cases_df = spark.createDataFrame(
        [("no", "a", None), ("blank", "b", " "), ("twice", "c", "mill mill")],
        documents_df.schema,
    )
    manifest_df = manifests.object_manifest(
        documents_df.union(edge_cases_df), ["corpus_id"]
    )
    args = manifest_df, ["corpus_id"], read_model(spark, odd_data), Settings()
    expected_rows = collect_rows(extraction.score_corpora(*args))
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", largest_corpus)
    scores_df = extraction.score_corpora(*args)
    assert not any("ngram#" in columns for columns in shuffled_columns(scores_df))
    assert_same_rows(scores_df, expected_rows)


def test_ingested_documents_are_counted_without_shuffling_text(
    spark, odd_data, expected, shuffled_columns
):
    counts_df = jobs()["experiment_from_raw_datasets"](spark, odd_data, stage="ingest")
    assert not any("text#" in columns for columns in shuffled_columns(counts_df))
    assert_same_rows(
        counts_df, [row[:3] for row in expected("experiment_from_raw_datasets")]
    )


def test_refresh_skips_word_lookup_for_small_corpora(
    spark, odd_data, expected, monkeypatch, largest_corpus
):
    monkeypatch.setattr(ngrams, "MAX_GATHERED_BYTES", largest_corpus)
    by_group_size = scoring.by_group_size
    row_counts = []
    monkeypatch.setattr(
        scoring,
        "by_group_size",
        lambda *args: row_counts.append(args[0].count()) or by_group_size(*args),
    )
    assert_same_rows(
        jobs()["refresh_changed_corpora"](spark, odd_data),
        expected("refresh_changed_corpora"),
    )
    assert row_counts == [0]


def test_index_shuffles_entries_instead_of_all_matches(
    spark, odd_data, expected, monkeypatch, shuffled_columns
):
    monkeypatch.setattr(Table, "write", lambda table, rows, replacing: rows)
    entries_df = jobs()["index_documents_by_keyphrase"](spark, odd_data)
    assert not any(
        "occurrences#" in columns for columns in shuffled_columns(entries_df)
    )
    assert_same_rows(entries_df, expected("index_documents_by_keyphrase"))
