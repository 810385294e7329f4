"""Test SimHash fingerprints, near-duplicate edges and connected components against brute-force references."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from keyloom.llm import components, hamming, simhash
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    check_passthrough_and_collect,
    prose,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def near_groups(values, max_distance=4):
    pairs = itertools.combinations(values, 2)
    return find_connected_components(
        values,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


@pytest.fixture(scope="module")
def rows():
    """Return edge-case documents plus chains of small edits whose endpoints are only transitively connected."""
    rows = make_edge_case_documents()
    rng = random.Random(0)
    for seed in range(6):
        words = prose(seed + 10, 400).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "Edited"
            rows.append((1000 - len(rows), rng.choice([" ", "\n"]).join(words), "web"))
    return rows + [(None, rows[-1][1], "web")]


def test_near_duplicate_groups_match_brute_force(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    groups = near_groups(set(fingerprints))
    ids = [row[0] for row in rows]
    assert any((a ^ b).bit_count() > 4 for a, group in groups.items() for b in group)

    def min_doc_id(value):
        return min(
            (
                id_
                for id_, fp in zip(ids, fingerprints)
                if fp in groups[value] and id_ is not None
            ),
            default=None,
        )

    expected_rows = [
        (doc_id, f"{value:016x}", min_doc_id(value))
        for doc_id, value in zip(ids, fingerprints)
    ]
    result = simhash.find_near_duplicate_groups(documents(spark, rows))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(result, expected_rows)

    deduplicated = check_passthrough_and_collect(
        simhash.drop_near_duplicates(documents(spark, rows))
    )
    assert set(deduplicated) <= set(rows) and len(deduplicated) == len(
        set(groups.values())
    )
    assert {
        (groups[reference_fingerprint(text)], doc_id)
        for doc_id, text, _ in deduplicated
    } == {(group, min_doc_id(value)) for value, group in groups.items()}


@pytest.mark.parametrize(("parts", "distance"), [(None, 4), (2, 4), (3, 6), (None, 0)])
def test_partitioned_tiled_search_matches_brute_force_components(
    spark, monkeypatch, configure, parts, distance
):
    monkeypatch.setattr(hamming, "TILE_ROWS", 40)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, values = random.Random(1), set()
    for _ in range(60):
        value = rng.getrandbits(64) & rng.choice([2**64 - 1, 2**30 - 1])
        for _ in range(6):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 7)))
            )
    values |= {rng.getrandbits(22) << 42 for _ in range(200)}
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    edges = collect_rows(
        hamming.near_links(
            spark.createDataFrame(pa.table({"fingerprint": signed})), distance, parts
        )
    )
    assert find_connected_components(signed.tolist(), edges) == near_groups(
        signed.tolist(), distance
    )


def test_threshold_allocation_covers_distance_at_minimum_cost():
    costs = (
        np.random.default_rng(0)
        .integers(0, 50, (4, 6, 30))
        .cumsum(axis=1)
        .astype(float)
    )
    candidates = [
        units for units in itertools.product(range(6), repeat=4) if sum(units) == 5
    ]
    for query, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert thresholds.sum() == 4 - 4 + 1
        assert costs[range(4), thresholds + 1, query].sum() == min(
            costs[range(4), c, query].sum() for c in candidates
        )


def test_correlated_bits_share_an_unprobed_partition(spark):
    rng = np.random.default_rng(0)
    correlated_bits = range(0, 64, 5)
    mask = np.uint64(sum(1 << bit for bit in correlated_bits))
    values = rng.integers(2**64, size=30_000, dtype=np.uint64) & ~mask
    values[::2] |= mask
    plan = hamming.build_partitioning(
        spark.createDataFrame(pa.table({"fingerprint": values.view(np.int64)})), 4
    )
    skewed_partition = [set(partition) for partition in plan.partitions].index(
        set(correlated_bits)
    )
    thresholds = plan.thresholds(values)
    assert (thresholds[skewed_partition] == -1).all() and (
        thresholds.max(axis=0) == 1
    ).all()


def test_partition_count_decreases_with_corpus_size():
    assert [hamming.choose_partition_count(10**power, 4) for power in (5, 8, 11)] == [
        5,
        3,
        2,
    ]


def test_connected_components_of_path_and_star_graphs_with_small_chunks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(components, "CHUNK_LINKS", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    shuffled = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(shuffled),
        *itertools.pairwise(range(300, 500)),
        *((999, n) for n in range(600, 800)),
    ]
    expected_rows = [
        (node, min(group))
        for node, group in find_connected_components(
            set(itertools.chain(*edges)), edges
        ).items()
    ]
    assert_same_rows(
        components.connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ),
        expected_rows,
    )
