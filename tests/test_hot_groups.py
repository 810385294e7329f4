"""Tests for plans that handle skewed groups and models too large for one task, using small tables and low limits."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.cli import jobs
from keyloom.functions import arrow
from keyloom.models import word_list
from keyloom.operators import exact_match, groups, pairing, rouge, scoring, substrings
from tests.brute_force import ranking
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def tiny_limits(monkeypatch):
    monkeypatch.setattr(groups, "MAX_SORTED_ROWS", 12)
    monkeypatch.setattr(groups, "MAX_LISTED_GROUPS", 3)
    monkeypatch.setattr(pairing, "MAX_PAIRED_ROWS", 30)
    monkeypatch.setattr(rouge, "TILE_SIDE", 7)
    monkeypatch.setattr(substrings, "MAX_LIST_ROWS", 5)
    monkeypatch.setattr(substrings, "MAX_AUTOMATON_PHRASES", 15)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 100)


@pytest.mark.parametrize(
    "name",
    [
        "best_reference_matches",
        "corpus_hit_counts",
        "drop_contained_phrases",
        "index_documents_by_keyphrase",
        "ingest_article_datasets",
        "keyphrases_by_locale",
        "manifest_from_objects",
        "missed_gold_phrases",
        "most_frequent_ngrams",
        "read_keyphrases",
        "read_references",
        "rouge_l_pairs",
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, odd_data, expected, tiny_limits, name
):
    assert_same_rows(jobs()[name](spark, odd_data), expected(name))


@pytest.mark.parametrize(
    "name",
    ["embed_phrases", "tag_phrases", "masked_mean_pool", "keyphrases_per_document"],
)
def test_word_list_too_large_to_broadcast_is_joined(
    spark, odd_data, expected, monkeypatch, configure, name
):
    monkeypatch.setattr(word_list, "MAX_BROADCAST_WORDS", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    assert_same_rows(jobs()[name](spark, odd_data), expected(name))


@pytest.mark.parametrize(
    "name",
    [
        "check_ngram_integrity",
        "score_phrases",
        "phrase_scores_document_scope",
        "select_keyphrases",
    ],
)
def test_scoring_by_phrase_id_preserves_results(
    spark, odd_data, expected, monkeypatch, name
):
    monkeypatch.setattr(groups, "_SPLIT_BYTES", 1)
    monkeypatch.setattr(scoring, "FREQUENT_WORD_BYTES", 2000)
    assert_same_rows(jobs()[name](spark, odd_data), expected(name))


def test_ranking_distributes_duplicate_rows_across_partitions(
    spark, tiny_limits, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(900).selectExpr(
        "if(id < 800, 'hot', string(id % 20)) AS key", "if(id < 700, 0, id) AS value"
    )
    ranked = collect_rows(
        groups.rank_within(df, ["key"], ["value"], "place", "size").select(
            "*", F.spark_partition_id()
        )
    )
    hot_key_rows = sorted(row[2:] + row[1:2] for row in ranked if row[0] == "hot")
    assert [(rank, size) for rank, size, *_ in hot_key_rows] == [
        (rank, 800) for rank in range(1, 801)
    ]
    assert [value for *_, value in hot_key_rows] == [0] * 700 + list(range(700, 800))
    assert (
        len({partition_id for _, _, partition_id, value in hot_key_rows if value == 0})
        > 2
    )


def test_asof_join_finds_next_value_without_cross_product(spark, tiny_limits):
    rng = random.Random(0)
    sizes = {"hot": 400, "sparse": 3}.items()
    left_rows, right_rows = (
        [(key, rng.randrange(-50, 300)) for key, n in sizes for _ in range(n)]
        for _ in range(2)
    )
    left_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate([*left_rows, ("lone", 1)])],
        "key string, at int, n int",
    )
    joined_df = groups.join_asof_forward(
        left_df, spark.createDataFrame(right_rows, "key string, at int"), ["key"], "at"
    )
    matches_by_row = [
        [row for row in right_rows if row[0] == key and row[1] > value]
        for key, value in left_rows
    ]
    assert_same_rows(
        joined_df,
        [
            (*min(matches), index)
            for index, matches in enumerate(matches_by_row)
            if matches
        ],
    )

    skewed_df = spark.range(200_000).selectExpr("'hot' AS key", "id AS at")
    joined_df = groups.join_asof_forward(
        skewed_df.selectExpr("*", "at AS was"), skewed_df, ["key"], "at"
    )
    assert joined_df.filter("at = was + 1").count() == 199_999


def _random_text(rng, max_length):
    return "".join(
        rng.choices("ab ,", weights=[4, 4, 2, 1], k=rng.randint(1, max_length))
    )


def test_per_entry_splitting_converges_to_sequential_result(spark, tiny_limits):
    """Short phrases over a two-letter alphabet overlap often, so splitting on one match breaks up others."""
    rng = random.Random(1)
    tags = [f"tag{index}" for index in range(25)]
    extracted = {
        tag: [(_random_text(rng, 9), -float(rank)) for rank in range(12)]
        for tag in tags
    }
    pools = {tag: [_random_text(rng, 4) for _ in range(10)] for tag in tags}
    gold = {tag: rng.choices(pools[tag], k=30) for tag in tags}
    keyphrases = spark.createDataFrame(
        [(tag, *row) for tag in tags for row in extracted[tag]],
        "tag string, keyphrase string, score double",
    )
    references = spark.createDataFrame(
        [(tag, "file", *row) for tag in tags for row in enumerate(gold[tag])],
        "tag string, object_key string, position int, gold_phrase string",
    )
    expected_rows = [
        (tag, *row)
        for tag in tags
        for row in enumerate(ranking.split_entries(extracted[tag], gold[tag]), 1)
    ]
    assert_same_rows(
        exact_match.split_entries(keyphrases, references, ["tag"]).dropna(),
        expected_rows,
    )


def test_only_keyphrases_with_changed_matches_are_recomputed(
    spark, tiny_limits, monkeypatch
):
    """The first gold phrase breaks the second's match in the top keyphrase, so only the second is reassigned."""
    replay_visits = exact_match._replay_visits
    visit_counts = []
    disjoint_phrases = [f"calm{index:02d}" for index in range(40)]

    def replay_visits_spy(entries, visits, entry):
        visit_counts.append(visits.count())
        return replay_visits(entries, visits, entry)

    monkeypatch.setattr(exact_match, "_replay_visits", replay_visits_spy)
    extracted = [
        (phrase, -float(rank))
        for rank, phrase in enumerate(
            ["old mill wheel", "a mill wheel", *disjoint_phrases]
        )
    ]
    gold = ["old mill", "mill wheel", *disjoint_phrases]
    keyphrases = spark.createDataFrame(
        extracted, "keyphrase string, score double"
    ).selectExpr("*", "'hot' AS tag")
    references = spark.createDataFrame(
        list(enumerate(gold)), "position int, gold_phrase string"
    )
    split_df = exact_match.split_entries(
        keyphrases, references.selectExpr("*", "'hot' tag", "'' object_key"), ["tag"]
    )
    assert_same_rows(
        split_df.dropna().drop("tag"),
        list(enumerate(ranking.split_entries(extracted, gold), 1)),
    )
    assert visit_counts == [42, 1]


def test_finds_best_match_for_long_phrases_with_rare_or_common_tokens(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(rouge, "MAX_INDEXED_TOKENS", 3)
    rng = random.Random(3)

    def make_phrase():
        return " ".join(
            f"t{int(rng.paretovariate(0.6)) % 50}" for _ in range(rng.randint(1, 7))
        )

    extracted = [(make_phrase(), -float(rank)) for rank in range(80)]
    gold = [make_phrase() for _ in range(80)]
    keyphrases = spark.createDataFrame(
        extracted, "keyphrase string, score double"
    ).selectExpr("*", "'hot' AS tag")
    references = spark.createDataFrame(
        list(enumerate(gold)), "position int, gold_phrase string"
    )
    matches_df = rouge.best_matches(
        keyphrases,
        references.selectExpr("*", "'hot' AS tag", "'' AS object_key"),
        ["tag"],
    )
    assert_same_rows(matches_df.drop("tag"), ranking.best_matches(extracted, gold))


def test_finds_phrases_across_text_chunk_boundaries(spark, tiny_limits):
    rng = random.Random(2)
    texts = [
        (key, n, "".join(rng.choices("ab😀\x00", k=n * 150)))
        for key in ("few", "many")
        for n in range(6)
    ]
    phrases = [("few", "a"), ("few", "😀\x00b"), ("few", "absent"), ("other", "a")]
    phrases += [
        ("many", texts[-1][2][start : start + size])
        for start in range(250, 258)
        for size in (1, 7, 300)
    ]
    matches_df = substrings.find_phrases(
        spark.createDataFrame(texts, "key string, number int, text string"),
        spark.createDataFrame(phrases, "key string, phrase string"),
        ["key"],
        "number",
    )
    expected_rows = {
        (
            key,
            n,
            phrase,
            sum(text.startswith(phrase, offset) for offset in range(len(text))),
        )
        for key, n, text in texts
        for phrase_key, phrase in phrases
        if phrase_key == key and phrase in text
    }
    assert_same_rows(matches_df, expected_rows)


def test_large_top_k_request_uses_multiple_partitions(spark, tmp_path, monkeypatch):
    """Random vectors are far apart, so only the words deliberately given the same vector cluster together."""
    vectors = np.random.default_rng(0).normal(size=(12_100, 32))
    vectors[:1500] = vectors[0]
    words = [f"w{index:05d}" for index in range(len(vectors))]
    body = {
        "CorpusName": "large",
        "SourcePrefix": "w",
        "TopK": 12_000,
        "DistanceThreshold": 0.01,
    }
    data_dir = write_tables(
        tmp_path,
        word_model=[
            (word, "NOUN", vector) for word, vector in zip(words, vectors.tolist())
        ],
        text_objects=[(word, word, moment(0)) for word in words],
        corpus_requests=[("large", moment(0), json.dumps(body))],
        source_texts=[],
    )
    map_groups, input_dfs = arrow.map_groups, []
    monkeypatch.setattr(
        arrow,
        "map_groups",
        lambda df, *args: input_dfs.append(df) or map_groups(df, *args),
    )
    [result] = jobs()["run_corpus_requests"](spark, data_dir).collect()
    assert input_dfs[0].select(F.spark_partition_id()).distinct().count() > 1
    assert (result.state, result.keyphrases) == (
        "READY",
        words[:1] + words[1500:12_000],
    )


def test_matches_include_phrase_columns_and_first_line_number(spark, tiny_limits):
    texts = [(key, 1, "b\n\naaa\nb aa") for key in ("few", "many")]
    phrases = [
        (key, phrase, len(phrase))
        for key in ("few", "many")
        for phrase in ("b", "aa", "ab")
    ]
    phrases += [("many", f"absent {index}", 0) for index in range(20)]
    matches_df = substrings.find_phrases(
        spark.createDataFrame(texts, "key string, number int, text string"),
        spark.createDataFrame(phrases, "key string, phrase string, letters int"),
        ["key"],
        "number",
        ["letters"],
        by_line=True,
    )
    assert_same_rows(
        matches_df,
        [
            (key, 1, *row)
            for key in ("few", "many")
            for row in (("b", 1, 2, 1), ("aa", 2, 3, 3))
        ],
    )
