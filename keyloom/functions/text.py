"""Column expressions for splitting text into lines, contexts, words and segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName

SEGMENT_WORDS = 256

# Unicode whitespace plus the four ASCII separators. In Java regexes, \v matches any vertical whitespace.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"
ONE_WORD = rf"\A{_NON_SPACE}+\z"
_LINE_BREAK = r"[\v\x1c-\x1e]"
_SPACE_IN_LINE = r"[\p{Zs}\t\x1f]"
_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
_URL = f"https?://{_NON_SPACE}+"

# Matches the period that ends a context, plus any second period and whitespace separating it from the next.
_CONTEXT_END = rf"\.(?:\.?{_SPACE_IN_LINE}+|(?={_LINE_BREAK})|\z)"


def lines(text: ColumnOrName) -> Column:
    """Split text into non-empty lines."""
    return F.array_remove(F.split(text, _LINE_BREAK), "")


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into non-empty words, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(f"{_NON_SPACE}+"), 0)


def word_keys(text: ColumnOrName) -> Column:
    """Normalize words into lookup keys by lowercasing them and stripping surrounding punctuation."""
    stripped_words = F.regexp_extract_all(
        text, F.lit(f"{_WORD_CHAR}(?:{_NON_SPACE}*{_WORD_CHAR})?"), 0
    )
    return F.transform(stripped_words, lambda word: F.lower(word))


def _contexts_sql(column: str) -> str:
    return rf"""transform(
        array_remove(split({column}, r'{_LINE_BREAK}|\.{_SPACE_IN_LINE}+'), ''),
        part -> if(endswith(part, '.'), left(part, length(part) - 1), part)
    )"""


def contexts(column: str) -> Column:
    """Split text into contexts, the sentence-like units whose boundaries a phrase cannot cross.

    Splits on line breaks and on periods followed by whitespace. Contexts are returned in order without their
    trailing period, so a standalone period becomes an empty context.
    """
    return F.expr(_contexts_sql(column))


def remove_urls(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _URL, "")


def normalize_for_counting(text: ColumnOrName) -> Column:
    """Prepare text for word and phrase counting by putting one context per line and removing URLs.

    Uses the same boundaries as ``contexts``, but takes two passes over the text instead of several per context.
    """
    return remove_urls(F.regexp_replace(text, _CONTEXT_END, "\n"))


def segments(column: str, max_words: int = SEGMENT_WORDS) -> Column:
    """Greedily pack contexts into ``struct<segment, word_count>`` entries of up to ``max_words`` words.

    Contexts are never split, so an oversized one becomes its own segment. To avoid copying text, the accumulator
    holds only numeric context spans, with the current span first.
    """
    return F.expr(segments_sql(column, max_words))


def segments_sql(column: str, max_words: int = SEGMENT_WORDS) -> str:
    """Return ``segments`` as a SQL expression for use inside a SQL lambda function."""
    context_span = f"struct(index + 1 AS start, 1 AS size, regexp_count(part, r'{_NON_SPACE}+') AS words)"
    spans = f"""aggregate(
        transform(parts, (part, index) -> {context_span}),
        cast(array() AS array<struct<start: int, size: int, words: int>>),
        (spans, next) -> if(
            get(spans, 0).words + next.words <= {max_words},
            array(struct(spans[0].start AS start, spans[0].size + 1 AS size, spans[0].words + next.words AS words))
                || slice(spans, 2, size(spans)),
            array(next) || spans
        )
    )"""
    segment = "struct(concat_ws('. ', slice(parts, span.start, span.size), '') AS segment, span.words AS word_count)"
    return f"transform(array({_contexts_sql(column)}), parts -> transform(reverse({spans}), span -> {segment}))[0]"
