"""Test POS tag patterns for parity with Python's ``re`` and handling of catastrophic backtracking."""

import itertools
import json
import re

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from keyloom.cli import jobs
from keyloom.sources import layouts
from keyloom.sources.tables import Output
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows

CATASTROPHIC_BACKTRACKING_PATTERN = r"(?!DET)(?:(\w|\w\w)+\d|NOUN$)"
OVER_STEP_LIMIT_PATTERN = r"NOUN$|(.*)(.*)(.*)(.*)(.*)(.*)\d\1\2\3\4\5\6"

TEXTS = [
    "".join(letters)
    for size in range(6)
    for letters in itertools.product("AB", repeat=size)
]
TEXTS += [
    "".join(letters)
    for size in range(1, 4)
    for letters in itertools.product("Aa\n-", repeat=size)
]

ATOMS = [
    "A",
    "B",
    "A",
    "B",
    "AB",
    "",
    ".",
    "[^A]",
    r"\w",
    r"\n",
    "^",
    "$",
    r"\b",
    r"\B",
    r"\A",
    r"\Z",
]
REGULAR_WRAPPERS = ["({})", "(?={})", "(?!{})", "(?i:{})", "(?ms:{})"]
REGULAR_WRAPPERS += [
    f"(?:{{}}){quantifier}"
    for quantifier in (
        "*",
        "+",
        "?",
        "*?",
        "+?",
        "{{2}}",
        "{{1,3}}",
        "{{0,2}}?",
        "{{2,}}",
    )
]
LOOKBEHIND_WRAPPERS = [
    "(?<=A){}",
    "{}(?<!AB)",
    r"{}(?<=\b.)",
    "{}(?<!^A)",
    "{}(?<=(?<!B)A|-)",
    "(?<=.(?={}))",
    "(?<!(?!{})..)",
]
EXTENDED_WRAPPERS = [
    "(?>{})",
    "(?:{})*+",
    "(?:{})?+",
    "(?:{}){{2,}}+",
    "(?<=A){}",
    "{}(?<!AB)",
]
EXTENDED_WRAPPERS += [r"{}\1", r"(?i:\1){}", "(?(1){}|B)"]


def pattern_strategy(wrappers):
    def extend(inner):
        pairs = st.builds(
            str.format, st.sampled_from(["{}{}", "(?:{}|{})"]), inner, inner
        )
        return pairs | st.builds(str.format, st.sampled_from(wrappers), inner)

    return st.lists(
        st.recursive(st.sampled_from(ATOMS), extend, max_leaves=4),
        min_size=1,
        max_size=3,
    ).map("".join)


def assert_agrees_with_re(pattern, matcher):
    results = {text: matcher(text) for text in TEXTS}
    for text, (matches, _) in results.items():
        assert matches == bool(re.match(pattern, text)), text
        assert not matches or all(
            results[text[:size]][1] for size in range(len(text) + 1)
        ), text


@pytest.fixture
def short_and_long(tmp_path, odd_rows):
    texts = {"short": "mill mill", "long": "mill " * 12}
    patterns = {
        "look": CATASTROPHIC_BACKTRACKING_PATTERN,
        "back": OVER_STEP_LIMIT_PATTERN,
    }
    bodies = {
        f"{name}-{key}": json.dumps(
            {"CorpusName": key, "SourcePrefix": key, "PosPattern": pattern}
        )
        for name, pattern in patterns.items()
        for key in texts
    }
    return write_tables(
        tmp_path / "data",
        text_objects=[(*pair, moment(0)) for pair in texts.items()],
        corpus_requests=[(name, moment(0), body) for name, body in bodies.items()],
        source_texts=[],
        word_model=odd_rows["word_model"],
    )


def test_requests_sharing_a_pattern_are_isolated(spark, short_and_long):
    result_df = jobs()["run_corpus_requests"](spark, short_and_long).drop("tag")
    ready_rows = [
        (name, "READY", ["mill"]) for name in ("look-short", "look-long", "back-short")
    ]
    assert_same_rows(result_df, [*ready_rows, ("back-long", "FAILED", [])])


@pytest.mark.parametrize(
    ("pattern", "failing"),
    [(CATASTROPHIC_BACKTRACKING_PATTERN, []), (OVER_STEP_LIMIT_PATTERN, ["long"])],
)
def test_document_failures_are_isolated_in_batch_and_streaming(
    spark, short_and_long, output, pattern, failing
):
    config = json.dumps({"pos_pattern": pattern})
    tables = Output(spark, output)
    batch_df = jobs()["keyphrases_per_document"](spark, short_and_long, output, config)
    successful_keys = [key for key in ("short", "long") if key not in failing]
    assert_same_rows(
        batch_df.select("object_key", "keyphrase"),
        [(key, "mill") for key in successful_keys],
    )
    streamed_df = jobs()["stream_document_keyphrases"](
        spark, short_and_long, output, config
    )
    assert_same_rows(
        streamed_df,
        [(key, "READY", ["mill"]) for key in successful_keys]
        + [(key, "FAILED", []) for key in failing],
    )
    for layout in (layouts.FAILURES, layouts.OBJECT_KEYPHRASES):
        reasons = collect_rows(tables[layout].read().select("reason").dropna())
        assert ["too many steps" in reason for (reason,) in reasons] == [True] * len(
            failing
        )
