"""End-to-end extraction pipeline as DataFrame transformations, from documents to scores and keyphrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyloom.config import Settings
from keyloom.models import Model, WordListModel
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.candidates import (
    extract_contributing_candidates,
    gathered_totals,
)
from keyloom.operators.metrics import (
    route_by_corpus_size,
    manifest_totals,
    reported_errors,
    shuffled_totals,
)
from keyloom.operators.scoring import score_ngrams, score_sql, score_summed
from keyloom.workspace import materialize_as_table


def score_corpora(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings,
    parts: Sequence[int] | None = None,
) -> DataFrame:
    """Score the n-grams of every corpus in a manifest. See ``manifest_totals`` for ``parts``.

    A small corpus is aggregated and scored in the same task, so its totals are neither materialized nor shuffled.
    """

    def score_distributed(df: DataFrame) -> DataFrame:
        return score_ngrams(
            materialize_as_table(shuffled_totals(df, keys, model, settings, parts)),
            keys,
        )

    def score_small_corpora(df: DataFrame) -> DataFrame:
        return score_summed(
            gathered_totals(df, keys, model, settings, word_sums=True), keys
        )

    return route_by_corpus_size(
        manifest, keys, model, score_small_corpora, score_distributed
    )


def corpus_keyphrases(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings,
    parts: Sequence[int] | None = None,
) -> DataFrame:
    """Extract the keyphrases of every corpus in a manifest as ``phrase_rank``, ``keyphrase`` and ``score``."""
    scores = score_corpora(manifest, keys, model, settings, parts)
    return BestPhrases.of(scores, keys, settings.top_k).keyphrases(model, settings)


def document_keyphrases(
    documents: DataFrame, keys: list[str], model: Model, settings: Settings
) -> DataFrame:
    """Extract a ranked, possibly empty ``keyphrases`` array for each document, treating it as a separate corpus.

    ``keys`` must uniquely identify the documents. With a word list model every step is row-local, so phrases are
    only shuffled when a list is too long for one task. If the model or pattern raises an exception for a document,
    its array is empty and ``error`` is set.
    """
    if not isinstance(model, WordListModel):
        manifest = documents.selectExpr("*", "1 AS part", "1 AS position")
        totals = materialize_as_table(
            manifest_totals(
                manifest, keys, model, settings, parts=[1], report_errors=True
            )
        )
        phrase_lists = BestPhrases.of(
            score_ngrams(totals, keys), keys, settings.top_k
        ).keyphrase_lists(model, settings)
        joined = documents.select(*keys).join(phrase_lists.hint("merge"), keys, "left")
        joined = joined.join(reported_errors(totals, keys), keys, "left")
        return joined.selectExpr(
            *keys, "nvl(keyphrases, array()) AS keyphrases", "error"
        )

    score_expr = score_sql(
        "it.ngram_len", "it.occurrences", "it.contribution", "it.log_word_freq"
    )
    ranked_expr = f"sort_array(transform(candidates, it -> struct(-({score_expr}) AS cost, it.ngram AS ngram)))"
    top_k_expr = f"transform(slice({ranked_expr}, 1, {settings.top_k}), it -> struct(it.ngram AS ngram, -it.cost AS score))"
    # ``error`` is passed through as a key column, and keys must be non-null.
    phrase_lists = extract_contributing_candidates(
        documents, keys, model, settings
    ).fillna("", "error")
    phrase_lists = BestPhrases.listed(
        phrase_lists.selectExpr(*keys, "error", f"{top_k_expr} AS phrases"),
        [*keys, "error"],
        settings.top_k,
    )
    return phrase_lists.keyphrase_lists(model, settings).selectExpr(
        *keys, "keyphrases", "nullif(error, '') AS error"
    )
