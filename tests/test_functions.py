"""Tests that compare column functions and array helpers with reference implementations on random input."""

import itertools
import json
import random
import re
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.functions import arrow, graphs, phrases, text, vectors
from keyloom.functions.decoding import parse_json
from keyloom.functions.patterns import TagPattern
from keyloom.functions.stemming import stem
from tests.brute_force import language, parsing, ranking
from tests.support import collect_rows

WHITE_SPACE = [
    character for character in map(chr, range(sys.maxunicode)) if character.isspace()
]

# Words from Porter's paper, each followed by its expected stem after all steps of the algorithm.
STEMS = """
    caresses caress  ponies poni  ties ti  cats cat  feed feed  agreed agre  plastered plaster  bled bled
    motoring motor  sing sing  conflated conflat  troubled troubl  sized size  hopping hop  falling fall
    hissing hiss  fizzed fizz  failing fail  filing file  happy happi  sky sky  relational relat
    conditional condit  rational ration  digitizer digit  conformabli conform  vietnamization vietnam
    feudalism feudal  hopefulness hope  sensibiliti sensibl  triplicate triplic  formative form
    electrical electr  goodness good  revival reviv  allowance allow  airliner airlin  replacement replac
    adjustment adjust  adoption adopt  homologous homolog  bowdlerize bowdler  probate probat  rate rate
    cease ceas  controll control  roll roll  generalizations gener  oscillators oscil
""".split()


def evaluate(spark, fragments, *columns):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    return collect_rows(
        spark.createDataFrame(pa.table({"text": texts})).select("text", *columns)
    )


def test_text_splitting_matches_reference(spark):
    fragments = [
        "a",
        "B",
        ".",
        ".",
        " ",
        "http://",
        "https:/",
        "/",
        "\u200b",
        "(",
        "İ",
    ] * 8 + WHITE_SPACE
    line_words_col = F.transform(
        text.lines(text.normalize_for_counting("text")), text.words
    )
    columns = text.contexts("text"), line_words_col, text.word_keys("text")
    for value, contexts, line_words, keys in evaluate(spark, fragments, *columns):
        assert contexts == language.contexts(value)
        ngrams = [
            " ".join(words[i : i + n])
            for words in line_words
            for n in (1, 2)
            for i in range(len(words) - n + 1)
        ]
        assert ngrams == list(language.windows(value, 2))
        assert keys == [
            core for _, core, _ in map(language.around_core, value.split()) if core
        ]


def test_segment_packing_matches_reference(spark):
    fragments = ["a " * 64, "a " * 128, "b", ". ", ". ", "\n.\n"]
    for value, segments in evaluate(spark, fragments, text.segments("text")):
        assert [tuple(segment.values()) for segment in segments] == language.segments(
            value
        )


def test_bracket_and_quote_validation_matches_reference(spark):
    checks = phrases.is_balanced("text"), phrases.is_wellformed("text")
    for alphabet in ("()[]“”{a", "'\" \n\xa0a"):
        for value, balanced, wellformed in evaluate(spark, alphabet, *checks):
            assert (balanced, wellformed) == (
                language.is_balanced(value),
                language.is_wellformed(value),
            )


def test_split_words_matches_python_whitespace_splitting():
    texts = [f"a{chr(code_point)}b" for code_point in range(0xD800)]
    assert arrow.split_words(pa.array(texts))[1].tolist() == [
        len(value.split()) for value in texts
    ]


@pytest.mark.parametrize("value", ["old mill ", "mill \u3000 ", " ", "\xa0\x1f"])
def test_split_words_ignores_trailing_buffer_bytes(value):
    # The invalid bytes simulate arbitrary memory past the last string of an array.
    offsets = np.array([0, len(value.encode())], np.int32)
    content = value.encode() + b"\xff" * 4
    texts = pa.StringArray.from_buffers(1, pa.py_buffer(offsets), pa.py_buffer(content))
    assert arrow.split_words(texts)[0].to_pylist() == value.split()


@pytest.mark.parametrize(
    "pos_pattern",
    [
        "",
        "^(ADJ)*(NOUN){2,3}$",
        "(?:ADJ|DET)+?NOUN",
        "NOUN(?!$)",
        r"ADJ\B",
        "(ADJ)?+NOUN",
        ".*DET$",
        "(?i)det",
        "(",
    ],
)
def test_prefixes_of_matching_tag_sequences_are_not_pruned(pos_pattern):
    pattern = TagPattern(pos_pattern)
    for tags in itertools.product(
        ["NOUN", "ADJ", "DET", "PUNCT", "PUNCTNOUN"], repeat=5
    ):
        results = [pattern.verdict(prefix) for prefix in itertools.accumulate(tags)]
        for length, (matches, _) in enumerate(results):
            assert not matches or all(viable for _, viable in results[:length])


@pytest.mark.parametrize(("word", "wanted"), list(zip(STEMS[::2], STEMS[1::2])))
def test_porter_stemming(word, wanted):
    assert stem(word) == wanted


# Points on a small grid are often identical or equidistant, which exercises tie-breaking.
POINTS = st.lists(st.tuples(*[st.integers(-1, 2)] * 3), min_size=1, max_size=14)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(POINTS, min_size=1, max_size=4), st.sampled_from(["cosine", "l1", "l2"])
)
def test_batched_linkage_matches_reference_at_each_threshold(point_sets, metric):
    sizes = np.array([len(points) for points in point_sets])
    batch = np.zeros((len(sizes), sizes.max(), 3))
    for group, points in zip(batch, point_sets):
        group[: len(points)] = vectors.normalize_rows(np.array(points, float))
    tree = graphs.average_linkage(batch, metric, sizes, np.full(len(sizes), 1.5))
    for threshold in (0.0, 0.3, 0.5, 1.0, 1.5):
        for labels, group, size in zip(
            graphs.cut_tree(*tree, np.full(len(sizes), threshold)), batch, sizes
        ):
            clusters = [
                np.flatnonzero(labels == label).tolist()
                for label in np.unique(labels[:size])
            ]
            assert clusters == ranking.compute_clusters(group[:size], metric, threshold)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    POINTS,
    st.sampled_from(["cosine", "l1", "l2"]),
    st.sampled_from([0.3, 0.5, 1.0, 1.5]),
)
def test_row_wise_linkage_and_pagerank_match_reference(points, metric, threshold):
    group = vectors.normalize_rows(np.array(points, float))
    thresholds = np.array([threshold])
    scores = -np.arange(len(points))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graphs, "MATRIX_CELLS", 3)
        [labels] = graphs.cut_tree(
            *graphs.average_linkage(
                group[None], metric, np.array([len(group)]), thresholds
            ),
            thresholds,
        )
        # Perturb the points to avoid exactly orthogonal pairs, where rounding would decide whether an edge exists.
        perturbed = vectors.normalize_rows(group + [0.011, 0.017, 0.029])
        [ranks] = graphs.pagerank(perturbed[None], scores[None], 1e-6, 100)
    assert ranks == pytest.approx(ranking.pagerank(perturbed, scores))
    clusters = [np.flatnonzero(labels == label).tolist() for label in np.unique(labels)]
    assert clusters == ranking.compute_clusters(group, metric, threshold)


def test_linkage_on_large_group_avoids_full_distance_matrix():
    group = vectors.normalize_rows(np.random.default_rng(0).normal(size=(12_000, 32)))[
        None
    ]
    tracemalloc.start()
    parents, _ = graphs.average_linkage(
        group, "cosine", np.array([12_000]), np.array([0.3])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (parents != np.arange(12_000)).any() and peak_bytes < 12_000**2


def test_only_complete_json_is_parsed(spark):
    """Fuzz valid JSON with deletions, insertions and suffixes that close brackets."""
    rng = random.Random(0)
    valid_json = json.dumps({"a": "x", "b": [1.5, {"c": None}]})
    fragments = [
        *"{}[],:\"'\\ \t\n\x0b0-.e/",
        '"z":',
        "[1",
        "],",
        '"complete":true}',
        '"parts":[',
        "NaN",
        valid_json,
    ]
    texts = [
        valid_json + '],"z":[1',
        valid_json + '],"complete":true}',
        valid_json + '],"parts":[' + valid_json,
        f" {valid_json}\n",
    ]
    for _ in range(20_000):
        offset = rng.choice([len(valid_json), rng.randrange(len(valid_json))])
        num_inserts = rng.randrange(4)
        texts.append(
            valid_json[:offset]
            + "".join(rng.choices(fragments, k=num_inserts))
            + valid_json[offset + rng.randrange(2) :]
        )
    parsed_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "*", parse_json("text", "struct<k: int>", "true")
    )
    assert [
        text
        for text, parsed in collect_rows(parsed_df)
        if bool(parsed) != (parsing.parse_json_object(text) is not None)
    ] == []


@pytest.mark.parametrize("pos_pattern", ["([A-Z]+)+ADP$", r"(\w|[^X]|..)*ADP\Z"])
def test_pathological_patterns_are_matched_in_linear_time(pos_pattern):
    pattern = TagPattern(pos_pattern)
    assert [
        pattern.verdict("NOUN" * 50 + suffix)[0] for suffix in ("ADPNOUN", "ADP", "")
    ] == [False, True, False]
    assert all(
        pattern.matches(tags) == bool(re.match(pos_pattern, tags))
        for tags in ("ADP", "NUMADP", "ADPNUM")
    )


def test_pagerank_is_numerically_stable_for_extreme_scores():
    ranks = graphs.pagerank(
        np.eye(3)[None], np.array([[900.0, 900.0, -900.0]]), 1e-12, 100
    )
    assert ranks[0] == pytest.approx([0.5, 0.5, 0.0])
