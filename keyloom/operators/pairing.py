"""Pair each tag's keyphrases with its gold phrases, for both kinds of evaluation.

Keyphrases are rows of ``keyphrase`` and ``score``; references are rows of ``gold_phrase`` with the
sort keys ``object_key`` and ``position``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.groups import (
    repartition_for_compute,
    large_groups,
    rank_within,
    split_groups,
)
from keyloom.workspace import materialize, materialize_as_table

# Maximum combined number of keyphrases and references collected into a single row.
MAX_PAIRED_ROWS = 50_000


def rank_keyphrases(keyphrases: DataFrame, keys: list[str]) -> DataFrame:
    rows = keyphrases.select(*keys, "keyphrase", "score")
    ranked = rank_within(rows, keys, [F.desc("score"), "keyphrase"], "phrase_rank")
    return ranked.select(
        *keys, F.expr("int(phrase_rank) AS phrase_rank"), "keyphrase", "score"
    )


def number_references(references: DataFrame, keys: list[str]) -> DataFrame:
    ranked = rank_within(references, keys, ["object_key", "position"], "reference_no")
    return ranked.select(
        *keys, F.expr("int(reference_no) AS reference_no"), "gold_phrase"
    )


@dataclass(frozen=True)
class PairedPhrases:
    """Keyphrases and references grouped by tag.

    ``lists`` has one row per tag within the size limits, with the sorted arrays ``keyphrases`` and ``references``.
    ``large`` holds the ranked keyphrases and numbered references of any oversized tags, one row per phrase.
    """

    lists: DataFrame
    large: tuple[DataFrame, DataFrame] | None

    def stored(self, keys: list[str]) -> PairedPhrases:
        """Materialize and repartition ``lists`` so that several metrics can reuse it without recomputation."""
        return PairedPhrases(
            repartition_for_compute(materialize_as_table(self.lists), keys), self.large
        )

    def sizes(self, keys: list[str]) -> DataFrame:
        """Return each tag's ``keyphrase_count`` and ``reference_count``."""
        count_exprs = (
            "bigint(size(keyphrases)) AS keyphrase_count",
            "bigint(size(`references`)) AS reference_count",
        )
        counts = self.lists.selectExpr(*keys, *count_exprs)
        if self.large is None:
            return counts
        large_rows = (
            self.large[0]
            .selectExpr(*keys, "false AS is_gold")
            .union(self.large[1].selectExpr(*keys, "true"))
        )
        return counts.union(
            large_rows.groupBy(*keys).agg(
                F.expr("count_if(NOT is_gold)"), F.expr("count_if(is_gold)")
            )
        )


def pair_with_references(
    keyphrases: DataFrame,
    references: DataFrame,
    keys: list[str],
    oversized_condition: str,
) -> PairedPhrases:
    """Pair each tag's keyphrases with its references.

    ``oversized_condition`` is a SQL predicate on ``count(found)`` and ``count(gold)`` that identifies tags too large
    for a single task.
    """
    predicted = keyphrases.selectExpr(
        *keys, "struct(-score AS cost, keyphrase) AS found"
    )
    gold = references.selectExpr(
        *keys, "struct(object_key, position, gold_phrase) AS gold"
    )
    rows = materialize(predicted.unionByName(gold, allowMissingColumns=True))
    large = None
    if (
        groups := large_groups(
            rows, keys, f"count(*) > {MAX_PAIRED_ROWS} OR {oversized_condition}"
        )
    ) is not None:
        rows, oversized = split_groups(rows, groups)
        oversized = materialize(oversized)
        predicted = oversized.filter("found IS NOT NULL").select(
            *keys, "found.keyphrase", F.expr("-found.cost AS score")
        )
        gold = oversized.filter("gold IS NOT NULL").select(*keys, "gold.*")
        large = materialize(rank_keyphrases(predicted, keys)), materialize(
            number_references(gold, keys)
        )
    lists = rows.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(found)).keyphrase AS keyphrases"),
        F.expr("sort_array(collect_list(gold)).gold_phrase AS `references`"),
    )
    return PairedPhrases(lists, large)
