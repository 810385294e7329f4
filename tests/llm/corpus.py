"""Helpers for building small document tables. All texts are synthetic."""

import random
import re

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that collide with the operators' own columns or need quoting.
CONFLICTING_COLUMN_NAMES = """
    key row content occurrences copies fingerprint group component_id size start taken spans host kept n_words failed
    matches findings license line lines site removed ids n_tokens shard part_no conversation n_chars _key_hash a.b `c
""".split()

_SYLLABLES = "ka lo mi ne su ta vi ro é ß".split()

# Tokenizer edge cases: whitespace variants, contractions, special tokens and rare characters.
_EDGE_CASE_FRAGMENTS = [
    *"   \n\r\t\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00'.,7é測😀\ufffd"
]
_EDGE_CASE_FRAGMENTS += ["the", "ing", "'s", "  ", "xxx"]
_RARE_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<s>", "<0x41>", "▁"]
) | st.characters(codec="utf-8")
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | _RARE_FRAGMENTS,
    max_size=6,
).map("".join)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return edge-case document rows.

    Covers nulls in every column, empty, blank and very long texts, unusual characters, and duplicate ids and rows.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "Two WORDS",
        "ÉCOLE İ three",
        "a\xa0b\u2028c\x1fd\x85e f g h ",
    ]
    texts += [
        "nul\x00l 😀 é ́x 測試 \x01 it's <|endoftext|> ▁x",
        "x" * 5000,
        prose("long", 30_000),
    ]
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(texts, -3)]
    rows += [
        (None, prose(1, 40), "odd"),
        (None, prose(2, 40), None),
        (None, None, None),
        (2**62, prose(3, 40), None),
    ]
    return (
        rows
        + [(20, prose(4, 40), "")] * 3
        + [(21, prose(5, 40), "é"), (21, prose(6, 40), "é")]
    )


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    return with_conflicting_columns(frame(spark, rows))


def check_passthrough_and_collect(result_df):
    """Assert that the extra columns passed through a filter unchanged, and return the rows without them."""
    assert result_df.columns == SCHEMA.names + CONFLICTING_COLUMN_NAMES
    rows = result_df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [tuple(row[:3]) for row in rows]
