"""Test the physical plan properties that jobs rely on at scale."""

import json
import re

import pytest
from pyspark.sql import functions as F

from keyloom.cli import jobs
from keyloom.config import Settings
from keyloom.operators import groups, manifests, metrics, requests, scoring
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.extraction import document_keyphrases
from keyloom.plans.counting import read_archived_scores
from keyloom.plans.manifests import (
    DEFAULT_TABLE_CONFIG,
    select_feed_documents,
    read_folder_documents,
)
from keyloom.sources.bucketed import BucketedTotals
from keyloom.sources.inputs import read_model, read_table
from keyloom.sources.schemas import SCHEMAS
from keyloom.workspace import materialize
from tests.odd_tables import moment
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_filters_and_projection_are_pushed_down_to_parquet_scan(
    spark, odd_data, plan_of
):
    plan = plan_of(
        select_feed_documents(
            read_table(spark, odd_data, "source_texts"), DEFAULT_TABLE_CONFIG
        ),
        "formatted",
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert (
        "GreaterThanOrEqual(timestamp_ms,1738368000000)" in pushed_filters
        and "EqualTo(language_code,en)" in pushed_filters
    )
    assert "arrived_at" not in re.search("ReadSchema: (.*)", plan)[1]


def test_candidate_extraction_avoids_shuffle_for_large_input(
    spark, odd_data, plan_of, monkeypatch
):
    monkeypatch.setattr(groups, "_SPLIT_BYTES", 1)
    plan = plan_of(jobs()["candidate_contributions"](spark, odd_data))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


def test_document_keyphrase_extraction_avoids_shuffle(
    spark, odd_data, plan_of, monkeypatch
):
    monkeypatch.setattr(groups, "_SPLIT_BYTES", 1)
    objects_df = read_table(spark, odd_data, "text_objects")
    model = read_model(spark, odd_data)
    assert "Exchange" not in plan_of(
        document_keyphrases(objects_df, ["object_key"], model, Settings())
    )


def test_fixed_part_totals_use_one_shuffle_and_match_general_totals(
    spark, odd_data, plan_of
):
    manifest_df = materialize(
        manifests.object_manifest(read_folder_documents(spark, odd_data), ["corpus_id"])
    )
    args = manifest_df, ["corpus_id"], read_model(spark, odd_data), Settings()
    fixed_df = metrics.manifest_totals(*args, manifests.OBJECT_PARTS)
    general_df = metrics.manifest_totals(*args)
    assert [plan_of(df).count("hashpartitioning") for df in (fixed_df, general_df)] == [
        1,
        2,
    ]
    assert_same_rows(fixed_df, general_df)


def test_word_lookup_shuffles_words_separately_from_phrases_for_large_input(
    spark, odd_data, plan_of, monkeypatch, configure
):
    monkeypatch.setattr(groups, "_SPLIT_BYTES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        plan_of(read_archived_scores(spark, odd_data), "formatted"),
    )
    [phrase_input] = [columns for columns in exchange_inputs if "ngram#" in columns]
    assert "word#" not in phrase_input and any(
        "word#" in columns for columns in exchange_inputs
    )


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    children = node.children()
    metric = node.metrics().get("shuffleRecordsWritten")
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


def test_frequent_word_lookup_avoids_shuffle(
    spark, sample_data, monkeypatch, configure
):
    monkeypatch.setattr(groups, "_SPLIT_BYTES", 1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    results, shuffled_row_counts = [], []
    for max_bytes in (0, 100_000):
        monkeypatch.setattr(scoring, "FREQUENT_WORD_BYTES", max_bytes)
        results.append(
            (scores_df := read_archived_scores(spark, sample_data)).collect()
        )
        shuffled_row_counts.append(
            count_shuffled_rows(scores_df._jdf.queryExecution().executedPlan())
        )
    assert_same_rows(*results)
    assert shuffled_row_counts[1] < 0.9 * shuffled_row_counts[0]


def test_bucketed_totals_merge_does_not_shuffle_stored_side(
    spark, output, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(500).selectExpr(
        "string(id % 7) corpus_id", "int(id % 3) ngram_len", "string(id) ngram"
    )
    increment_df = df.selectExpr(
        "*", "1L AS ngram_freq", "double(null) AS ngram_contrib"
    )
    totals = BucketedTotals(spark, f"{output}/it's")
    totals.merge(increment_df, 0)
    # Simulate a new session, which has an empty catalog and may use different settings.
    for table in spark.catalog.listTables(pattern="keyloom_totals_*"):
        spark.sql(f"DROP TABLE {table.name}")
    configure({"spark.sql.shuffle.partitions": "5"})
    totals.merge(increment_df, 1)
    stored_plan, increment_plan = plan_of(totals.plus(increment_df)).split(
        "Bucketed: true"
    )
    assert "Exchange" not in stored_plan and increment_plan.count("Exchange") == 1
    assert len(totals.read().inputFiles()) == 3
    assert_same_rows(
        totals.plus(increment_df), increment_df.withColumn("ngram_freq", F.lit(3))
    )


def test_texts_are_ranked_only_for_duplicate_ids(spark, odd_data, plan_of):
    object_plan = plan_of(
        manifests.object_manifest(
            read_folder_documents(spark, odd_data), ["corpus_id"]
        ),
        "formatted",
    )
    operator_inputs = re.findall(
        r"\) (?:Window|Exchange)\nInput \[\d+\]: (.*)", object_plan
    )
    assert operator_inputs and not any(
        "text#" in columns for columns in operator_inputs
    )
    row_plan = plan_of(
        manifests.row_manifest(read_table(spark, odd_data, "source_texts"), ["feed"])
    )
    unique_plan, duplicate_plan = row_plan.split("+- Window")
    assert "hashpartitioning" not in unique_plan and re.search(
        "(?s)hashpartitioning.*LeftSemi", duplicate_plan
    )


@pytest.mark.parametrize("lowest", [-3, -(2**63)])
def test_positions_are_ordered_by_id_and_text_for_any_id(spark, lowest):
    expected_rows = [
        (lowest, "b"),
        (lowest, "c"),
        (lowest + 1, "a"),
        (5, "a"),
        (5, "z"),
        (6, ""),
    ]
    df = spark.createDataFrame(
        expected_rows[::-1], "doc_id bigint, text string"
    ).selectExpr("*", "1 feed", "1 file_id")
    assert (
        collect_rows(
            manifests.row_manifest(df, ["feed"])
            .orderBy("position")
            .select("doc_id", "text")
        )
        == expected_rows
    )


def test_small_request_batch_pushes_down_source_filters_without_shuffling_text(
    spark, odd_data, plan_of
):
    bodies = [
        {"CorpusName": "a", "SourcePrefix": "dossiers/"},
        {"CorpusName": "b", "SourceTable": "hot"},
    ]
    raw_df = spark.createDataFrame(
        [("id", moment(9), json.dumps(body)) for body in bodies],
        SCHEMAS["corpus_requests"],
    )
    parsed_df = materialize(requests.parse_requests(raw_df))
    for select, table, filters in (
        (
            requests.requested_objects,
            "text_objects",
            ["StringStartsWith(object_key,dossiers/)"],
        ),
        (
            requests.requested_rows,
            "source_texts",
            ["EqualTo(feed,hot)", "LessThanOrEqual(timestamp_ms,"],
        ),
    ):
        plan = plan_of(
            select(parsed_df, read_table(spark, odd_data, table)), "formatted"
        )
        assert (
            all(predicate in plan for predicate in filters)
            and "hashpartitioning" not in plan
        )


def test_large_top_k_request_preserves_partial_limit_for_other_requests(spark, plan_of):
    scores_df = spark.range(900).selectExpr(
        "string(id % 2) corpus_id", "1 ngram_len", "string(id) ngram", "id score"
    )
    requests_df = spark.createDataFrame(
        [("0", 100), ("1", 12_000)], "corpus_id string, top_k int"
    )
    top_phrases = BestPhrases.requested(
        scores_df,
        requests_df.selectExpr("*", "'l1' metric", "1d distance_threshold"),
        ["corpus_id"],
    )
    assert re.search("WindowGroupLimit.*100, Partial", plan_of(top_phrases.lists))


def test_top_phrases_apply_partial_limit_before_shuffle(spark, odd_data, plan_of):
    plan = plan_of(jobs()["corpus_phrase_pagerank"](spark, odd_data))
    assert re.search(
        r"Exchange hashpartitioning\(corpus_id.*\n.*WindowGroupLimit.*1000, Partial",
        plan,
    )


@pytest.mark.parametrize(
    "name",
    ["corpus_hit_counts", "best_reference_matches", "rouge_l_pairs", "delete_corpora"],
)
def test_plan_has_no_cross_join_or_row_wise_python_udf(spark, odd_data, plan_of, name):
    plan = plan_of(jobs()[name](spark, odd_data))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_skewed_join_key_is_split_between_two_aggregations(spark, plan_of, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS key", "id"
    )
    joined_df = groups.join_skewed(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    result_df = joined_df.filter("id > first").groupBy("key").count()
    assert sum(row["count"] + 1 for row in result_df.collect()) == 90_000
    assert "skew=true" in plan_of(result_df)
