"""Predicates and filters for phrases and short phrase lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.text import SPACE

# (opener, closer) pairs that must be balanced, and quotes that must occur an even number of times.
BRACKET_PAIRS = (("(", ")"), ("[", "]"), ("“", "”"))
STRAIGHT_QUOTES = ("'", '"')


def _char_class(chars: tuple[str, ...]) -> str:
    """Build a regex character class that is safe to embed in a raw SQL string literal."""
    return "[" + re.escape("".join(chars)).replace("'", r"\x27") + "]"


_BRACKET_OR_QUOTE = _char_class(sum(BRACKET_PAIRS, STRAIGHT_QUOTES))


def has_brackets_or_quotes(column: str) -> Column:
    """Check whether a text contains a bracket or quote. If it doesn't, all of its substrings are well-formed."""
    return F.expr(f"{column} RLIKE r'{_BRACKET_OR_QUOTE}'")


def _balanced_sql(column: str) -> str:
    # A closing bracket at depth 0 sets the depth to null, which propagates through the rest of the aggregate.
    return " AND ".join(
        f"""(NOT (contains({column}, '{opener}') OR contains({column}, '{closer}')) OR 0 <=> aggregate(
            regexp_extract_all({column}, r'{_char_class((opener, closer))}', 0),
            0,
            (depth, mark) -> CASE WHEN mark = '{opener}' THEN depth + 1 WHEN depth > 0 THEN depth - 1 END
        ))"""
        for opener, closer in BRACKET_PAIRS
    )


def is_balanced(column: str) -> Column:
    """Check that, for each bracket type, the nesting depth never goes negative and ends at zero."""
    return F.expr(_balanced_sql(column))


def is_wellformed(column: str) -> Column:
    """Check that brackets are balanced, quotes are paired, and the phrase doesn't span two adjacent quotations."""
    return F.expr(wellformed_sql(column))


def wellformed_sql(column: str) -> str:
    """Return ``is_wellformed`` as a SQL expression for use inside a SQL lambda function."""
    paired = " AND ".join(
        f"regexp_count({column}, r'{_char_class((quote,))}') % 2 = 0"
        for quote in STRAIGHT_QUOTES
    )
    adjacent_quotes = rf"(?s).({_char_class(STRAIGHT_QUOTES)}){SPACE}+\1."
    checks = f"{_balanced_sql(column)} AND {paired} AND {column} NOT RLIKE r'{adjacent_quotes}'"
    return f"if({column} RLIKE r'{_BRACKET_OR_QUOTE}', {checks}, true)"


def drop_contained_phrases(ranked_col: str, field: str) -> Column:
    """Drop entries from a ranked array of structs whose ``field`` is a substring of a higher-ranked entry's."""
    is_contained = f"exists(slice(entries, 1, index), better -> contains(better.{field}, entry.{field}))"
    return F.expr(
        f"transform(array({ranked_col}), entries -> filter(entries, (entry, index) -> NOT {is_contained}))[0]"
    )
