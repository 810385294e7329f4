"""Force distributed linkage and PageRank on small lists and compare them with the reference implementations."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyloom.cli import jobs
from keyloom.config import Settings
from keyloom.functions import arrow, graphs
from keyloom.functions.vectors import normalize_rows
from keyloom.operators import best_phrases, linkage, walks
from keyloom.operators.extraction import document_keyphrases
from keyloom.plans import thesaurus
from keyloom.sources.inputs import read_model, read_table
from tests.brute_force import ranking
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(linkage, "MAX_LOCAL_POINTS", 6)
    monkeypatch.setattr(linkage, "MAX_LAST_CLUSTERS", 4)
    monkeypatch.setattr(linkage, "BLOCK_POINTS", 7)
    monkeypatch.setattr(linkage, "SHARD_POINTS", 2)
    monkeypatch.setattr(walks, "BLOCK_NODES", 8)


def make_point_sets():
    """Build point sets with many duplicate, zero and equidistant vectors to exercise tie-breaking."""
    rng = np.random.default_rng(0)
    grids = [rng.integers(-1, 2 + i % 2, (1 + 2 * i, 3)) for i in range(10)]
    edge_cases = [
        np.zeros((9, 3)),
        np.ones((9, 3)),
        np.pad(np.vstack([np.eye(3), -np.eye(3)]), ((2, 2), (0, 0))),
    ]
    return [
        normalize_rows(points.astype(float))
        for points in [*grids, *edge_cases, rng.normal(size=(18, 3))]
    ]


def make_members_df(spark, cases):
    rows = [
        (key, *params, *member)
        for key, (points, *params) in enumerate(cases)
        for member in enumerate(points.tolist())
    ]
    schema = "list int, metric string, distance_threshold double, member int, vector array<double>"
    return spark.createDataFrame(rows, schema)


def test_reciprocal_merges_match_sequential_merges_for_all_metrics_and_ties(
    spark, tiny_blocks
):
    param_grid = [
        (metric, threshold)
        for metric in ("cosine", "l1", "l2")
        for threshold in (0.0, 0.5, 1.0, 1.5, np.inf)
    ]
    cases = [(points, *params) for points in make_point_sets() for params in param_grid]
    tree = linkage.build_merge_tree(make_members_df(spark, cases), ["list"])
    merges = [
        (key, member, *merge)
        for key, case in enumerate(cases)
        for member, merge in ranking.compute_merges(*case).items()
    ]
    assert_same_rows(tree, merges)
    clusters = [
        (key, member, cluster[0])
        for key, case in enumerate(cases)
        for cluster in ranking.compute_clusters(*case)
        for member in cluster[1:]
    ]
    assert_same_rows(linkage.cut_tree(tree, ["list"]), clusters)


@pytest.mark.parametrize("metric", ["cosine", "l1"])
def test_chunked_tile_returns_same_closest_pairs(monkeypatch, metric):
    rng = np.random.default_rng(1)
    clusters = rng.integers(0, 25, 40)
    vectors = normalize_rows(rng.integers(-1, 2, (40, 3)).astype(float))
    sizes = np.bincount(clusters)[clusters] + (clusters % 7 == 0)
    columns = {
        "cluster": clusters,
        "point": range(40),
        "weight": [1] * 40,
        "size": sizes,
    }
    block = linkage._ClusterBlock(
        pa.record_batch({**columns, "vector": arrow.from_matrix(vectors)})
    )

    def collect_pairs():
        return [
            pair
            for chunk in linkage._closest_pairs(block, block, metric, 9)
            for pair in zip(*map(list, chunk))
        ]

    unchunked_pairs = collect_pairs()
    monkeypatch.setattr(graphs, "MATRIX_CELLS", 100)
    assert_same_rows(collect_pairs(), unchunked_pairs)


@pytest.mark.parametrize("side", [7, 64])
@pytest.mark.parametrize("noise", [0, 1e-8, 1])
def test_tile_prefilter_prunes_pairs_and_matches_full_matrix(monkeypatch, side, noise):
    monkeypatch.setattr(linkage, "_SCREEN_SIDE", side)
    rng = np.random.default_rng(5)

    def make_block(ids):
        vectors = normalize_rows(
            rng.integers(-1, 2, (len(ids), 5)) + noise * rng.normal(size=(len(ids), 5))
        )
        vectors[:9] = 0
        columns = {
            "cluster": ids,
            "point": ids,
            "weight": [1] * len(ids),
            "size": [1] * len(ids),
        }
        return linkage._ClusterBlock(
            pa.record_batch({**columns, "vector": arrow.from_matrix(vectors)})
        )

    def collect_pairs(*tile):
        return [
            pair
            for chunk in linkage._closest_pairs(*tile, "cosine", 9)
            for pair in zip(*map(list, chunk))
        ]

    left = make_block(range(0, 600, 2))
    for right in (left, make_block(range(1, 500, 2))):
        assert (
            sum(len(rows) for rows, *_ in left.close_cosines(right))
            < len(left.ids) * len(right.ids) / 5
        )
        prefiltered_pairs = collect_pairs(left, right)
        with monkeypatch.context() as patch:
            patch.setattr(left, "are_points", False)
            assert prefiltered_pairs == collect_pairs(left, right)


def test_long_list_is_distributed_across_tasks(spark, monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    monkeypatch.setattr(linkage, "MAX_LOCAL_POINTS", 500)
    monkeypatch.setattr(linkage, "MAX_LAST_CLUSTERS", 30)
    monkeypatch.setattr(linkage, "BLOCK_POINTS", 200)
    map_groups, tile_counts = arrow.map_groups, []

    def map_groups_spy(df, keys, *args):
        tile_counts.extend(
            collect_rows(
                df.withColumn("task", F.spark_partition_id())
                .groupBy(*keys, "task")
                .count()
            )
        )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(arrow, "map_groups", map_groups_spy)
    points = normalize_rows(np.random.default_rng(2).normal(size=(1500, 12)))
    points[1000:] = points[0]
    tree = linkage.build_merge_tree(
        make_members_df(spark, [(points, "cosine", 0.25)]), ["list"]
    )
    [parents], [heights] = graphs.average_linkage(
        points[None], "cosine", np.array([1500]), np.array([0.25])
    )
    merged = np.flatnonzero(heights < 0.25)
    expected_rows = zip(
        merged.tolist(), parents[merged].tolist(), heights[merged].tolist()
    )
    assert_same_rows(tree.drop("list", "branch_size"), expected_rows)
    assert (
        max(row[-1] for row in tile_counts) <= 500
        and len({row[-2] for row in tile_counts}) >= 5
    )


def test_later_rounds_compare_only_clusters_affected_by_merges(spark, monkeypatch):
    """Points lie on an arc with increasing gaps, so only the first two are reciprocal nearest neighbors."""
    monkeypatch.setattr(linkage, "MAX_LOCAL_POINTS", 297)
    monkeypatch.setattr(linkage, "MAX_LAST_CLUSTERS", 2)
    monkeypatch.setattr(linkage, "BLOCK_POINTS", 50)
    map_groups, pair_counts = arrow.map_groups, []

    def map_groups_spy(df, keys, *args):
        if "tile" in keys:
            pairs = F.expr(
                "count_if(block <= other) * count_if(block >= other) AS pairs"
            )
            pair_counts.append(
                df.groupBy(*keys).agg(pairs).agg(F.sum("pairs")).first()[0]
            )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(arrow, "map_groups", map_groups_spy)
    angles = np.cumsum(np.linspace(0.005, 0.015, 300))
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    tree = linkage.build_merge_tree(
        make_members_df(spark, [(points, "cosine", np.inf)]), ["list"]
    )
    [parents], [heights] = graphs.average_linkage(
        points[None], "cosine", np.array([300]), np.array([np.inf])
    )
    assert_same_rows(
        tree.drop("list", "branch_size"),
        zip(range(1, 300), parents[1:].tolist(), heights[1:].tolist()),
    )
    assert len(pair_counts) > 1 and max(pair_counts[1:]) < pair_counts[0] / 20


def test_multi_block_list_has_low_replication_and_balanced_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "MAX_LOCAL_POINTS", 590)
    monkeypatch.setattr(linkage, "MAX_LAST_CLUSTERS", 2)
    monkeypatch.setattr(linkage, "BLOCK_POINTS", 25)
    map_groups, tile_counts = arrow.map_groups, []

    def map_groups_spy(df, keys, *args):
        if "tile" in keys:
            tile_counts.extend(
                collect_rows(
                    df.withColumn("task", F.spark_partition_id())
                    .groupBy("tile", "task")
                    .count()
                )
            )
        return map_groups(df, keys, *args)

    monkeypatch.setattr(arrow, "map_groups", map_groups_spy)
    points = normalize_rows(np.random.default_rng(7).normal(size=(600, 32)))
    tree = linkage.build_merge_tree(
        make_members_df(spark, [(points, "cosine", np.inf)]), ["list"]
    )
    [parents], [heights] = graphs.average_linkage(
        points[None], "cosine", np.array([600]), np.array([np.inf])
    )
    assert_same_rows(
        tree.drop("list", "branch_size"),
        zip(range(1, 600), parents[1:].tolist(), heights[1:].tolist()),
    )
    _, partition_ids, row_counts = zip(*tile_counts)
    assert sum(row_counts) == 6 * len(points) and np.bincount(
        partition_ids
    ).tolist() == [7, 7, 7]


def make_nodes_df(spark, groups):
    rows = [
        (key, key, 1000 * key + index, *node)
        for key, (vectors, scores) in enumerate(groups)
        for index, node in enumerate(zip(vectors.tolist(), scores.tolist()))
    ]
    return spark.createDataFrame(
        rows, "clique int, group int, node bigint, vector array<double>, score double"
    )


def test_block_power_iteration_matches_dense_pagerank_and_converges_per_group(
    spark, tiny_blocks
):
    rng = np.random.default_rng(3)
    groups = [
        (normalize_rows(rng.normal(mean, 1, (size, 4))), rng.normal(size=size))
        for mean, size in ((1, 60), (9, 20))
    ]
    groups[0][0][:3] = 0
    groups += [
        (np.eye(4), np.array([900.0, 900.0, 0.0, -900.0])),
        (np.ones((1, 4)) / 2, np.zeros(1)),
    ]
    with walks.SimilarityGraph(nodes := make_nodes_df(spark, groups)) as graph:
        ranks = dict(collect_rows(walks.power_iteration(graph, nodes, 1e-6, 100)))
        assert graph._stored.selectExpr("max(size(nodes))").first()[0] <= 15
    assert len(ranks) == nodes.count()
    for key, (vectors, scores) in enumerate(groups):
        [dense_ranks] = graphs.pagerank(vectors[None], scores[None], 1e-6, 100)
        assert [
            ranks[1000 * key + index] for index in range(len(scores))
        ] == pytest.approx(dense_ranks, abs=1e-12)


def test_stationary_ranks_converge_quickly_with_weak_and_missing_edges(
    spark, tiny_blocks, monkeypatch
):
    rng = np.random.default_rng(4)
    groups = [
        (normalize_rows(rng.normal(1, 1, (40, 4))), rng.normal(size=40)),
        (np.eye(4), np.array([9.0, 9, 0, -900])),
    ]
    groups += [
        (
            normalize_rows(np.array([[1, 0, 0, 0], [1, 1e-15, 0, 0], [0, 1.0, 0, 0]])),
            np.array([0.0, -3, 1]),
        )
    ]
    spread, calls = walks.SimilarityGraph.spread, []
    monkeypatch.setattr(
        walks.SimilarityGraph, "spread", lambda *args: calls.append(1) or spread(*args)
    )
    with walks.SimilarityGraph(nodes := make_nodes_df(spark, groups)) as graph:
        ranks = sorted(collect_rows(walks.stationary_ranks(graph, nodes)))
    dense_ranks = np.concatenate(
        [
            graphs.pagerank(vectors[None], scores[None], 1e-15, 250)[0]
            for vectors, scores in groups
        ]
    )
    assert np.abs([rank for _, rank in ranks] - dense_ranks).sum() < 1e-9
    assert len(calls) <= 16


def test_stationary_rank_iterations_shuffle_arrays_instead_of_per_node_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(walks, "BLOCK_NODES", 100)
    monkeypatch.setattr(walks, "PART_CELLS", 700)
    rng = np.random.default_rng(6)
    groups = [
        (normalize_rows(rng.normal(1, 1, (size, 4))), rng.normal(size=size))
        for size in (300, 90, 50, 2, 1)
    ]
    spread, results = walks.SimilarityGraph.spread, []
    monkeypatch.setattr(
        walks.SimilarityGraph,
        "spread",
        lambda *args: results.append(spread(*args)) or results[-1],
    )
    with walks.SimilarityGraph(nodes := make_nodes_df(spark, groups)) as graph:
        ranks = sorted(collect_rows(walks.stationary_ranks(graph, nodes)))
        assert graph.buckets == 3 and 3 < results[-1].count() <= 30
    dense_ranks = np.concatenate(
        [
            graphs.pagerank(vectors[None], scores[None], 1e-15, 250)[0]
            for vectors, scores in groups
        ]
    )
    assert np.abs([rank for _, rank in ranks] - dense_ranks).sum() < 1e-9


@pytest.mark.parametrize(
    "name",
    [
        "build_phrase_hierarchy",
        "cluster_pagerank",
        "corpus_phrase_pagerank",
        "index_documents_by_keyphrase",
        "keyphrase_parameter_sweep",
        "run_corpus_requests",
        "select_keyphrases",
        "tune_distance_threshold",
    ],
)
def test_jobs_return_same_rows_on_long_list_path(
    spark, odd_data, expected, monkeypatch, name
):
    monkeypatch.setattr(
        best_phrases, "MAX_LIST_PHRASES", 12 if name == "cluster_pagerank" else 60
    )
    monkeypatch.setattr(walks, "BLOCK_NODES", 40)
    encode, encode_calls = best_phrases._encoded, []
    monkeypatch.setattr(
        best_phrases,
        "_encoded",
        lambda *args: encode_calls.append(args) or encode(*args),
    )
    assert_same_rows(jobs()[name](spark, odd_data), expected(name))
    assert encode_calls


def test_document_keyphrases_are_unchanged_on_long_list_path(
    spark, odd_data, monkeypatch
):
    args = (
        read_table(spark, odd_data, "text_objects"),
        ["object_key"],
        read_model(spark, odd_data),
        Settings(),
    )
    expected_rows = collect_rows(document_keyphrases(*args))
    monkeypatch.setattr(best_phrases, "MAX_LIST_PHRASES", 5)
    assert {len(keyphrases) > 5 for _, keyphrases, _ in expected_rows} == {False, True}
    assert_same_rows(document_keyphrases(*args), expected_rows)


def test_cutting_stored_tree_matches_clustering_at_each_threshold(
    spark, odd_data, output, tmp_path
):
    thesaurus.build_phrase_hierarchy(spark, odd_data, output)
    for threshold in (0.0, 0.3, 1.0):
        config = json.dumps({"top_k": 1000, "distance_threshold": threshold})
        expected_df = jobs()["cluster_phrases"](spark, odd_data, config).filter(
            "corpus_id = 'large'"
        )
        assert_same_rows(
            thesaurus.cut_phrase_hierarchy(
                spark, str(tmp_path), output, threshold, "large"
            ),
            expected_df,
        )
