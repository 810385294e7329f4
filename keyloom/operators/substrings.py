"""Substring matching of phrases against texts within each group, without a pairwise comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions import arrow
from keyloom.functions.phrases import drop_contained_phrases
from keyloom.operators.groups import (
    join_skewed,
    large_groups,
    rank_within,
    split_groups,
)
from keyloom.workspace import materialize, materialize_as_table

# Maximum phrases per Aho-Corasick automaton, and the target amount of text scanned per task.
MAX_AUTOMATON_PHRASES = 200_000
SHARD_BYTES = 4 << 20

# Maximum group size for collecting ranked phrases into an array and comparing them within one row.
MAX_LIST_ROWS = 4_000

_CHUNK_LENGTH = 256


def find_phrases(
    texts: DataFrame,
    phrases: DataFrame,
    keys: list[str],
    id_col: str,
    passthrough_cols: Sequence[str] = (),
    by_line: bool = False,
) -> DataFrame:
    """Return one row per row of ``texts`` and distinct ``phrase`` of the same group found in its ``text``.

    The output has ``keys``, ``id_col`` (which identifies a text within its group), ``phrase`` and
    ``occurrences``, which includes overlapping matches. Empty phrases are ignored. Cost scales with the text size
    and the number of matches, not with texts times phrases.

    If the phrases are already distinct, ``passthrough_cols`` can be copied to their matches to avoid a join.
    ``by_line`` searches each line separately and adds ``first_line``, the 1-based line number of the first match.
    """
    phrases = phrases.filter("phrase != ''").select(*keys, "phrase", *passthrough_cols)
    phrases = (
        materialize_as_table(phrases)
        if passthrough_cols
        else materialize(phrases.distinct())
    )
    texts = texts.filter("text != ''").select(*keys, id_col, "text")
    large_keys = large_groups(phrases, keys, f"count(*) > {MAX_AUTOMATON_PHRASES}")
    if large_keys is None:
        matches = _search_with_automata(texts, phrases, keys, id_col, by_line)
    else:
        regular, oversized = zip(
            split_groups(texts, large_keys), split_groups(phrases, large_keys)
        )
        matches = _search_with_automata(*regular, keys, id_col, by_line)
        matches = matches.unionByName(
            _join_on_substrings(*oversized, keys, id_col, by_line)
        )
    return matches if by_line else matches.drop("first_line")


def _iter_matches(
    automaton: ahocorasick.Automaton, texts: list[str], by_line: bool
) -> Iterator[list[int]]:
    """Yield [text index, phrase index, occurrence count, first line number] for each phrase found in a text."""
    for text_idx, text in enumerate(texts):
        matches = {}
        for line_no, line in enumerate(text.split("\n") if by_line else [text], 1):
            for _, phrase_idx in automaton.iter(line):
                matches.setdefault(phrase_idx, [text_idx, phrase_idx, 0, line_no])[
                    2
                ] += 1
        yield from matches.values()


def _search_with_automata(
    texts: DataFrame, phrases: DataFrame, keys: list[str], id_col: str, by_line: bool
) -> DataFrame:
    """Match with Aho-Corasick, sharding groups by text size and replicating their phrases to every shard."""
    phrase_schema = phrases.drop(*keys).schema
    sizes = texts.groupBy(*keys).agg(
        F.expr(f"sum(octet_length(text) + 16) div {SHARD_BYTES} AS _extra_shards")
    )
    sharded = materialize_as_table(sizes.filter("_extra_shards > 0"))
    texts, phrases = (
        join_skewed(df, sharded, keys, "left").fillna(0, "_extra_shards")
        for df in (texts, phrases)
    )
    texts = texts.selectExpr(
        "*", f"pmod(xxhash64({id_col}), _extra_shards + 1) AS _shard"
    )
    phrases = phrases.selectExpr("*", "explode(sequence(0, _extra_shards)) AS _shard")

    def search_shard(
        text_batch: pa.RecordBatch, phrase_batch: pa.RecordBatch
    ) -> arrow.Batches:
        automaton = ahocorasick.Automaton()
        for phrase_idx, phrase in enumerate(arrow.to_strings(phrase_batch["phrase"])):
            automaton.add_word(phrase, phrase_idx)
        automaton.make_automaton()
        matches = np.array(
            list(
                _iter_matches(automaton, arrow.to_strings(text_batch["text"]), by_line)
            ),
            np.int64,
        )
        text_indices, phrase_indices, counts, first_lines = matches.reshape(
            -1, 4
        ).T.copy()
        columns = {
            name: phrase_batch[name].take(phrase_indices)
            for name in phrase_schema.names
        }
        columns.update(occurrences=counts, first_line=first_lines.astype(np.int32))
        yield arrow.extend_batch(text_batch, [*keys, id_col], text_indices, **columns)

    match_schema = StructType.fromDDL("occurrences bigint, first_line int")
    schema = StructType(
        [*texts.select(*keys, id_col).schema, *phrase_schema, *match_schema]
    )
    return arrow.map_cogroups(texts, phrases, [*keys, "_shard"], search_shard, schema)


def _join_on_substrings(
    texts: DataFrame, phrases: DataFrame, keys: list[str], id_col: str, by_line: bool
) -> DataFrame:
    """Explode texts into substrings of each phrase length in their group, then equi-join them to the phrases."""
    lengths = phrases.groupBy(*keys).agg(
        F.expr("collect_set(length(phrase)) AS lengths")
    )
    # The cost of substring() is linear in its offset, so split long texts into overlapping chunks first.
    chunks_expr = (
        f"explode(transform(sequence(1, length(text), {_CHUNK_LENGTH}),"
        f" start -> substring(text, start, {_CHUNK_LENGTH} + array_max(lengths) - 1))) AS piece"
    )
    lines = F.posexplode(F.split("text", "\n") if by_line else F.array("text")).alias(
        "_line", "text"
    )
    substrings = (
        join_skewed(texts, lengths, keys)
        .select(*keys, id_col, "lengths", lines)
        .filter("text != ''")
        .selectExpr("*", chunks_expr)
        .selectExpr(
            "*", "explode(filter(lengths, size -> size <= length(piece))) AS size"
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_CHUNK_LENGTH}, length(piece) - size + 1))) AS start",
        )
        .select(
            *keys, id_col, "_line", F.expr("substring(piece, start, size) AS phrase")
        )
    )
    matches = join_skewed(substrings, phrases, [*keys, "phrase"]).groupBy(
        *phrases.columns, id_col
    )
    return matches.agg(
        F.count("*").alias("occurrences"), F.expr("min(_line) + 1 AS first_line")
    )


def drop_contained(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop each ``keyphrase`` contained in a higher-ranked one of its group, and add ``phrase_rank`` by ``score``."""
    rows = rows.select(*keys, "keyphrase", "score")
    large_keys = large_groups(rows, keys, f"count(*) > {MAX_LIST_ROWS}")
    regular, oversized = (
        (rows, None) if large_keys is None else split_groups(rows, large_keys)
    )
    lists = regular.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(-score, keyphrase, score))) AS ranked")
    )
    remaining = drop_contained_phrases("ranked", "keyphrase")
    result = lists.select(*keys, F.posexplode(remaining).alias("index", "entry"))
    result = result.select(
        *keys, F.expr("index + 1 AS phrase_rank"), "entry.keyphrase", "entry.score"
    )
    return (
        result
        if oversized is None
        else result.unionByName(_drop_contained_by_search(oversized, keys))
    )


def _drop_contained_by_search(rows: DataFrame, keys: list[str]) -> DataFrame:
    # Containment is transitive, so it doesn't matter whether the higher-ranked phrase is itself dropped.
    deduplicated = rows.groupBy(*keys, "keyphrase").agg(F.max("score").alias("score"))
    ranked = materialize(
        rank_within(deduplicated, keys, [F.desc("score"), "keyphrase"], "place")
    )
    matches = find_phrases(
        ranked.withColumnRenamed("keyphrase", "text"),
        ranked.withColumnRenamed("keyphrase", "phrase"),
        keys,
        "place",
    )
    best_ranks = matches.groupBy(*keys, F.expr("phrase AS keyphrase")).agg(
        F.min("place").alias("first_place")
    )
    remaining = ranked.join(best_ranks, [*keys, "keyphrase"], "left").filter(
        "place = nvl(first_place, 1)"
    )
    remaining = rank_within(materialize(remaining), keys, ["place"], "phrase_rank")
    return remaining.select(
        *keys, F.expr("int(phrase_rank) AS phrase_rank"), "keyphrase", "score"
    )
