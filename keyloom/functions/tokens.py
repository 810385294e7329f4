"""Detokenization of the token lists in labelled datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName, let

# Penn Treebank conventions: bracket escapes, opening and closing double quotes, and tokens that
# attach to the previous or next token.
BRACKET_ESCAPES = {"-LRB-": "(", "-RRB-": ")"}
DOUBLE_QUOTES = "`` ''".split()
ATTACH_TO_PREVIOUS = ". , ; : ? ! % ... ) ] } '' n't 's 'm 'd 'll 're 've".split()
ATTACH_TO_NEXT = "( [ { $ # ``".split()


def restore_brackets(text: Column) -> Column:
    for escape, bracket in BRACKET_ESCAPES.items():
        text = F.replace(text, F.lit(escape), F.lit(bracket))
    return text


def detokenize(tokens: ColumnOrName) -> Column:
    """Join tokens into text, reattaching punctuation, quotes and contractions to their words."""

    def join_tokens(non_empty_tokens: Column) -> Column:
        def format_token(token: Column, index: Column) -> Column:
            previous = F.get(non_empty_tokens, index - 1)
            omit_space = (
                (index == 0)
                | token.isin(ATTACH_TO_PREVIOUS)
                | previous.isin(ATTACH_TO_NEXT)
            )
            normalized = F.when(token.isin(DOUBLE_QUOTES), '"').otherwise(token)
            return F.concat(F.when(omit_space, "").otherwise(" "), normalized)

        return F.array_join(F.transform(non_empty_tokens, format_token), "")

    return let(F.filter(tokens, lambda token: token != ""), join_tokens)
