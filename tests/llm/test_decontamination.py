"""Test contamination matching against the full edit distance matrix of every benchmark item and document pair."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import decontamination
from keyloom.llm.decontamination import (
    ItemMatcher,
    MatchRules,
    edit_distances,
    normalized_words,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    check_passthrough_and_collect,
    prose,
)
from tests.support import assert_same_rows

QUESTION_STEM = "which of the following"


def reference_edit_distances(pattern, text, free_start=True):
    column = list(range(len(pattern) + 1))
    distances = []
    for text_symbol in text:
        previous = column
        column = [0 if free_start else column[0] + 1]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != text_symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        distances.append(column[-1])
    return distances


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1),
    st.integers(1, 20),
    st.lists(st.integers(0, 3), max_size=60),
)
def test_bit_parallel_edit_distances_match_reference(motif, repeats, text):
    assert edit_distances(motif * repeats, text) == reference_edit_distances(
        motif * repeats, text
    )


@pytest.mark.parametrize("chunk_size", [1 << 18, 20])
@pytest.mark.parametrize("percent", [0, 25, 45, 99])
def test_matcher_finds_all_matches_with_correct_spans(monkeypatch, percent, chunk_size):
    monkeypatch.setattr(decontamination, "CHUNK_SIZE", chunk_size)
    rng = random.Random(percent)
    items = [rng.choices("abc", k=rng.randint(1, 14)) for _ in range(15)]
    items += [[*"abcab", *rng.choices("abce", k=rng.randint(1, 9))] for _ in range(10)]
    texts = [rng.choices("aabbccd", k=rng.randrange(70)) for _ in range(60)]
    matcher = ItemMatcher(list(enumerate(map(" ".join, items))), MatchRules(percent))
    for text, matches in zip(
        texts, matcher(pa.array(map(" ".join, texts))).to_pylist()
    ):
        min_distances = {
            i: min(reference_edit_distances(item, text), default=99)
            for i, item in enumerate(items)
        }
        expected = {
            i: distance
            for i, distance in min_distances.items()
            if distance <= len(items[i]) * percent // 100
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected
        for match in matches:
            passage = text[match["first_word"] :][: match["n_words"]]
            assert (
                reference_edit_distances(
                    items[match["item_id"]], passage, free_start=False
                )[-1]
                == match["distance"]
            )
            first_end = (
                reference_edit_distances(items[match["item_id"]], text).index(
                    match["distance"]
                )
                + 1
            )
            assert match["first_word"] + match["n_words"] == first_end


@pytest.fixture(scope="module")
def shared_stem():
    items = [
        (item_id, f"{QUESTION_STEM} {prose(item_id, 8 + item_id % 20)}")
        for item_id in range(2000)
    ]
    return items, ItemMatcher(items, MatchRules())


def test_shared_question_stem_does_not_trigger_edit_distance_calls(
    shared_stem, monkeypatch
):
    (items, matcher), calls = shared_stem, []
    monkeypatch.setattr(
        decontamination,
        "edit_distances",
        lambda *args: calls.append(args) or edit_distances(*args),
    )
    texts = [
        f"{prose(f'before {i}', 30)} {QUESTION_STEM} {prose(f'after {i}', 30)}"
        for i in range(200)
    ]
    results = matcher(pa.array([*texts, items[7][1]])).to_pylist()
    assert [match["item_id"] for matches in results for match in matches] == [
        7
    ] and len(calls) == 2


def test_memory_is_bounded_for_long_text_with_repeated_stem_and_item(shared_stem):
    items, matcher = shared_stem
    tracemalloc.start()
    [matches] = matcher(
        pa.array([f"{QUESTION_STEM} " * 220_000 + f"{items[0][1]} " * 3000])
    ).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [tuple(match.values()) for match in matches] == [
        (0, 0, 12, 880_000, 12)
    ] and peak_bytes < 100e6


@pytest.mark.parametrize(
    ("rules", "wanted"),
    [(MatchRules(), [1, 1]), (MatchRules(min_item_words=5), [0, 1])],
)
def test_short_items_match_within_text_unless_below_min_item_words(rules, wanted):
    results = ItemMatcher([(0, "Who built the mill?")], rules)(
        pa.array(["Ask who built the mill", "who built the mill"])
    )
    assert list(map(len, results)) == wanted


def test_word_normalization_handles_case_punctuation_and_missing_spaces():
    assert normalized_words("STRAßE, ﬁne—it's 測試 café!") == [
        "strasse",
        "fine",
        "it",
        "s",
        "測",
        "試",
        "café",
    ]


@pytest.mark.parametrize("group_bytes", [1 << 20, 400])
def test_flags_and_drops_only_contaminated_documents(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(decontamination, "GROUP_BYTES", group_bytes)
    question = prose("question", 40)
    answer = prose("answer", 20)
    items = [
        (1, question),
        (1, question),
        (1, question + "?"),
        (None, answer),
        (3, None),
        (4, "..."),
        (5, "Two words"),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")

    def edit_question(n_edits):
        return " ".join(
            "other" if i % 3 == 1 and i < 3 * n_edits else word
            for i, word in enumerate(question.split())
        )

    cases = {
        100: (
            f"{prose(0, 30_000)} {question.upper().replace(' ', '!!\n')}",
            [(1, 0, 40, 30_000, 40)],
        ),
        101: (
            f"{answer}. {edit_question(10)}",
            [(None, 0, 20, 0, 20), (1, 10, 40, 20, 40)],
        ),
        102: (edit_question(11), []),
        103: ("These two words are quoted.", [(5, 0, 2, 1, 2)]),
    }
    rows = [
        (doc_id, text, "web") for doc_id, (text, _) in cases.items()
    ] * 2 + make_edge_case_documents()
    matches_by_text = {text: matches for text, matches in cases.values()} | {
        "Two WORDS": [(5, 0, 2, 0, 2)]
    }
    actual = decontamination.find_contamination(
        documents(spark, rows), benchmark_df
    ).collect()
    expected = [
        (doc_id, bool(matches_by_text.get(text)), matches_by_text.get(text, []))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        [(*row[:2], list(map(tuple, row.matches))) for row in actual], expected
    )
    clean_rows = check_passthrough_and_collect(
        decontamination.drop_contaminated(documents(spark, rows), benchmark_df)
    )
    assert_same_rows(
        clean_rows, [row for row in rows if not matches_by_text.get(row[1])]
    )


def test_multi_group_benchmark_materializes_only_matches_of_distinct_texts(
    spark, monkeypatch
):
    materialize = decontamination.materialize_as_table
    tables = []
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 400)
    monkeypatch.setattr(
        decontamination,
        "materialize_as_table",
        lambda df: tables.append(materialize(df)) or tables[-1],
    )
    items = [(item_id, prose(f"item {item_id}", 30)) for item_id in range(6)]
    clean_rows = [(doc_id, prose(doc_id, 50), "web") for doc_id in range(40)]
    duplicate_rows = [
        (100 + i, f"{items[0][1]} {items[5][1]}", "web") for i in range(40)
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    assert_same_rows(
        check_passthrough_and_collect(
            decontamination.drop_contaminated(
                documents(spark, clean_rows + duplicate_rows), benchmark_df
            )
        ),
        clean_rows,
    )
    *scan_counts, final_count = (table.count() for table in tables)
    assert len(scan_counts) > 2 and (sum(scan_counts), final_count) == (2, 1)


@pytest.mark.parametrize("items", [[], [(1, "?")]])
def test_benchmark_without_words_drops_no_documents(spark, items):
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    clean_df = decontamination.drop_contaminated(
        documents(spark, make_edge_case_documents()), benchmark_df
    )
    assert_same_rows(
        check_passthrough_and_collect(clean_df), make_edge_case_documents()
    )
