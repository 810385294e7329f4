"""Exact-match evaluation: split keyphrases around the gold phrases they contain, then count the matches."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.common import let, safe_divide
from keyloom.functions.text import SPACE
from keyloom.operators.groups import (
    join_asof_forward,
    join_skewed,
    rank_within,
    split_groups,
)
from keyloom.operators.pairing import PairedPhrases, pair_with_references
from keyloom.operators.substrings import find_phrases
from keyloom.session import ship_package
from keyloom.workspace import materialize, materialize_as_table

# Maximum substring searches per tag in a single task (about one second of work).
MAX_SEARCHES = 30_000_000
TOO_MANY_SEARCHES = f"count(found) * count(gold) > {MAX_SEARCHES}"

_MISSED, _INTACT = -2, -1


def _match_references(text: str, references: list[str]) -> list[int]:
    """Split one keyphrase around each reference in order and return each reference's match status.

    A status is ``_MISSED``, ``_INTACT``, or the index of the later reference that split the match.
    ``matched_refs`` tracks the indices of the references that match each fragment.
    """
    entries = [text]
    matched_refs = [[]]
    statuses = [_MISSED] * len(references)
    for ref_index, phrase in enumerate(references):
        match_index = next(
            (index for index, entry in enumerate(entries) if phrase in entry), None
        )
        if match_index is None:
            continue
        statuses[ref_index] = _INTACT
        if entries[match_index] == phrase:
            matched_refs[match_index].append(ref_index)
            continue
        for prev_ref_index in matched_refs[match_index]:
            statuses[prev_ref_index] = ref_index
        remainders = (
            remainder.strip() for remainder in entries[match_index].split(phrase, 1)
        )
        prefix, suffix = (
            [] if remainder in string.punctuation else [remainder]
            for remainder in remainders
        )
        entries[match_index : match_index + 1] = [*prefix, phrase, *suffix]
        matched_refs[match_index : match_index + 1] = [
            *([] for _ in prefix),
            [ref_index],
            *([] for _ in suffix),
        ]
    return statuses


def _match_references_batch(texts: pa.Array, references: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_match_references, texts.to_pylist(), references.to_pylist())),
        pa.list_(pa.int32()),
    )


def _split_in_row(entries: Column, references: Column) -> Column:
    """For each reference in order, split the first entry that contains it into prefix, match and suffix."""

    def clean_remainder(remainder: Column) -> Column:
        trimmed = F.array(F.regexp_replace(remainder, rf"\A{SPACE}+|{SPACE}+\z", ""))
        return F.filter(trimmed, lambda text: ~F.lit(string.punctuation).contains(text))

    def split_first_match(acc: Column, phrase: Column) -> Column:
        def split_at(position: Column) -> Column:
            entry = F.element_at(acc, position)
            start = F.position(phrase, entry)
            prefix = F.left(entry, start - 1)
            suffix = F.substr(entry, start + F.length(phrase))
            preceding = F.slice(acc, 1, position - 1)
            following = F.slice(acc, position + 1, F.size(acc))
            fragments = F.concat(
                preceding,
                clean_remainder(prefix),
                F.array(phrase),
                clean_remainder(suffix),
                following,
            )
            return F.when(position > 0, fragments).otherwise(acc)

        return let(
            F.array_position(
                F.transform(acc, lambda entry: entry.contains(phrase)), True
            ).cast("int"),
            split_at,
        )

    return F.aggregate(references, entries.cast("array<string>"), split_first_match)


def split_entries(
    keyphrases: DataFrame,
    references: DataFrame,
    keys: list[str],
    paired: PairedPhrases | None = None,
) -> DataFrame:
    """Lowercase each tag's keyphrases and split them around that tag's references.

    Returns rows of ``entry_no`` and ``phrase``. References are appended as rows with a null ``entry_no`` so
    that matches can be counted without another join. Pass ``paired`` to reuse an existing pairing of the inputs.
    """
    ship_package(keyphrases.sparkSession)
    paired = paired or pair_with_references(
        keyphrases, references, keys, TOO_MANY_SEARCHES
    )
    split_expr = _split_in_row(
        F.expr("transform(keyphrases, phrase -> lower(phrase))"), F.col("references")
    )
    df = paired.lists.select(*keys, split_expr.alias("entries"), "references")
    df = df.selectExpr("*", "size(entries) AS entry_count")
    df = df.selectExpr(
        *keys, "entry_count", "posexplode(entries || `references`) AS (index, phrase)"
    )
    df = df.selectExpr(
        *keys, "if(index < entry_count, index + 1, null) AS entry_no", "phrase"
    )
    if paired.large is None:
        return df
    gold = paired.large[1].select(
        *keys, F.expr("int(null) AS entry_no"), F.expr("gold_phrase AS phrase")
    )
    return df.unionByName(_split_entries_distributed(*paired.large, keys)).unionByName(
        gold
    )


def _split_entries_distributed(
    keyphrases: DataFrame, references: DataFrame, keys: list[str]
) -> DataFrame:
    """Split keyphrases by fixed-point iteration, for tags that are too large for one task.

    Splitting never creates new substrings, so a gold phrase can only match keyphrases that originally contained
    it, and these are tried in rank order. Match attempts (``visits``) are evaluated independently per keyphrase.
    If an earlier split removed the phrase, it is retried on the next keyphrase. If a later split breaks its match,
    it is retried at its next occurrence in the references. Each attempt depends only on earlier ones, so the result
    converges to that of the sequential algorithm. After the first pass, only keyphrases whose attempts changed
    are re-evaluated.
    """
    phrase_keys = [*keys, "phrase"]
    entry_keys = [*keys, "phrase_rank"]
    entries = keyphrases.selectExpr(*keys, "phrase_rank", "lower(keyphrase) AS text")
    gold = references.selectExpr(*keys, "gold_phrase AS phrase", "reference_no")
    substring_matches = materialize(find_phrases(entries, gold, keys, "phrase_rank"))
    first_matches = substring_matches.groupBy(*phrase_keys).agg(
        F.min("phrase_rank").alias("phrase_rank")
    )
    first_references = gold.groupBy(*phrase_keys).agg(
        F.min("reference_no").alias("reference_no")
    )
    initial_attempts = materialize_as_table(
        first_matches.join(first_references, phrase_keys)
    )

    def compute_retries(visits: DataFrame) -> DataFrame:
        """Return the follow-up match attempts, with the rank of the keyphrase that triggered each as ``origin``."""
        outcomes = _replay_visits(entries, visits, entry_keys).withColumn(
            "origin", F.col("phrase_rank")
        )
        missed_retries = join_asof_forward(
            outcomes.filter(f"fate = {_MISSED}").drop("fate"),
            substring_matches,
            phrase_keys,
            "phrase_rank",
        )
        split_retries = join_asof_forward(
            outcomes.filter("fate >= 0").drop("fate"), gold, phrase_keys, "reference_no"
        )
        return materialize_as_table(
            missed_retries.unionByName(split_retries).distinct()
        )

    retries = changes = compute_retries(initial_attempts)
    while not changes.isEmpty():
        changed_keys = changes.select(*entry_keys).distinct()
        recomputed = compute_retries(
            join_skewed(
                initial_attempts.unionByName(retries.drop("origin")),
                changed_keys,
                entry_keys,
                "left_semi",
            )
        )
        unchanged, stale = split_groups(
            retries, changed_keys.withColumnRenamed("phrase_rank", "origin")
        )
        changes = materialize_as_table(
            stale.unionByName(recomputed)
            .groupBy(*retries.columns)
            .count()
            .filter("count = 1")
        )
        retries = materialize_as_table(unchanged.unionByName(recomputed))

    joined = entries.join(
        _collect_candidate_matches(
            initial_attempts.unionByName(retries.drop("origin")), entry_keys
        ),
        entry_keys,
        "left",
    )
    split_expr = _split_in_row(F.array("text"), F.coalesce("visits.phrase", F.array()))
    fragments = joined.select(
        *entry_keys, F.posexplode(split_expr).alias("piece", "phrase")
    )
    ranked = rank_within(
        materialize(fragments), keys, ["phrase_rank", "piece"], "entry_no"
    )
    return ranked.selectExpr(*keys, "int(entry_no) AS entry_no", "phrase")


def _collect_candidate_matches(visits: DataFrame, entry: list[str]) -> DataFrame:
    """Collect each keyphrase's distinct match attempts in order. Only its substrings qualify, bounding the array."""
    return visits.groupBy(*entry).agg(
        F.expr("sort_array(collect_set(struct(reference_no, phrase))) AS visits")
    )


def _replay_visits(
    entries: DataFrame, visits: DataFrame, entry: list[str]
) -> DataFrame:
    """Return the missed or split match attempts, with their status (``fate``) and the reference that determined it."""
    statuses = F.arrow_udf(_match_references_batch, "array<int>")(
        "text", "visits.phrase"
    )
    evaluated = (
        _collect_candidate_matches(visits, entry)
        .join(entries, entry)
        .select("*", F.posexplode(statuses).alias("turn", "fate"))
    )
    outcomes = evaluated.filter(f"fate != {_INTACT}").selectExpr(
        *entry,
        "fate",
        "visits[turn].phrase AS phrase",
        "visits[greatest(turn, fate)].reference_no AS reference_no",
    )
    return materialize_as_table(outcomes)


def phrase_outcomes(
    keyphrases: DataFrame,
    references: DataFrame,
    keys: list[str],
    paired: PairedPhrases | None = None,
) -> DataFrame:
    """Return the ``retrieved`` count after splitting and the ``is_gold`` flag for each tag and distinct ``phrase``."""
    grouped = split_entries(keyphrases, references, keys, paired).groupBy(
        *keys, "phrase"
    )
    return grouped.agg(
        F.expr("count(entry_no) AS retrieved"),
        F.expr("bool_or(entry_no IS NULL) AS is_gold"),
    )


def count_hits(
    keyphrases: DataFrame,
    references: DataFrame,
    keys: list[str],
    paired: PairedPhrases | None = None,
) -> DataFrame:
    """Count distinct gold phrases matched (``tp``) and missed (``fn``), and all other entries (``fp``), per tag."""
    counts = phrase_outcomes(keyphrases, references, keys, paired).groupBy(*keys)
    counts = counts.agg(
        F.expr("count_if(is_gold AND retrieved > 0) AS tp"),
        F.expr("sum(retrieved) AS entries"),
        F.expr("count_if(retrieved = 0) AS fn"),
    )
    return counts.select(*keys, "tp", F.expr("entries - tp AS fp"), "fn")


def micro_metrics(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum corpus counts per group, ignoring nulls, and compute micro-averaged precision, recall, F1 and F2."""
    sums = (F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ("tp", "fp", "fn"))
    totals = counts.groupBy(*keys).agg(F.count("*").alias("corpora"), *sums)
    return totals.withColumns(
        {
            "precision": safe_divide("tp", F.expr("tp + fp")),
            "recall": safe_divide("tp", F.expr("tp + fn")),
            "f1": safe_divide(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")),
            "f2": safe_divide(F.expr("5 * tp"), F.expr("5 * tp + fp + 4 * fn")),
        }
    )
