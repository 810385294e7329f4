"""Aggregate n-gram frequencies and contributions into partials per manifest part and totals per corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.functions.common import is_finite
from keyloom.models import Model, WordListModel
from keyloom.operators import ngrams
from keyloom.operators.candidates import (
    ERROR_LENGTH,
    extract_document_ngrams,
    gathered_totals,
)
from keyloom.operators.groups import by_group_size


def sightings(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    report_errors: bool = False,
) -> DataFrame:
    """Extract each document's words and candidate phrases, with their ``weight`` in that document."""
    doc_ngrams = extract_document_ngrams(
        manifest,
        [*keys, "part", "position"],
        model,
        settings,
        ["contribution"],
        report_errors,
    )
    return doc_ngrams.withColumn(
        "weight", F.expr("if(is_candidate, greatest(contribution, 0), 0)")
    )


def part_weights(doc_ngrams: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``freq`` and ``contrib`` for every n-gram in each part.

    A phrase's weight comes from the first document in the part that contains it. A positive weight becomes
    the part's ``contrib``, counted once; otherwise ``contrib`` is null.
    """
    return doc_ngrams.groupBy(*keys, "part", "ngram_len", "ngram").agg(
        F.expr("sum(occurrences) AS freq"),
        F.expr("nullif(min_by(weight, position), 0) AS contrib"),
    )


def filter_contributing_weights(weights: DataFrame) -> DataFrame:
    """Keep the part weights of all unigrams, and of longer phrases with a non-null contribution."""
    return weights.filter("ngram_len = 1 OR contrib IS NOT NULL")


def compute_partials(doc_ngrams: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each part's partial frequencies and contributions from its per-document n-grams."""
    return filter_contributing_weights(part_weights(doc_ngrams, keys))


def sum_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Sum partials into ``ngram_freq`` and ``ngram_contrib`` per corpus and n-gram. A sum with no partials is null."""
    return sum_totals(
        partials.withColumnsRenamed({"freq": "ngram_freq", "contrib": "ngram_contrib"}),
        keys,
    )


def sum_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Sum totals into one row per corpus and n-gram."""
    return totals.groupBy(*keys, "ngram_len", "ngram").agg(
        F.sum("ngram_freq").alias("ngram_freq"),
        F.sum("ngram_contrib").alias("ngram_contrib"),
    )


def _aggregate_pivoted_totals(
    doc_ngrams: DataFrame, keys: list[str], parts: Sequence[int]
) -> DataFrame:
    """Compute the sums of ``compute_partials`` in a single aggregation by pivoting parts into columns."""
    measures = {"freq": "sum(occurrences)", "weight": "min_by(weight, position)"}
    columns = [
        f"nvl({measures[name]} FILTER (WHERE part = {n}), 0) AS {name}_{n}"
        for n in parts
        for name in measures
    ]
    pivoted = doc_ngrams.groupBy(*keys, "ngram_len", "ngram").agg(*map(F.expr, columns))
    freq = " + ".join(
        f"if(ngram_len = 1 OR weight_{n} > 0, freq_{n}, 0)" for n in parts
    )
    contrib = " + ".join(f"weight_{n}" for n in parts)
    sums = f"{freq} AS ngram_freq", f"nullif({contrib}, 0) AS ngram_contrib"
    return pivoted.selectExpr(*keys, "ngram_len", "ngram", *sums).filter(
        "ngram_len = 1 OR ngram_contrib IS NOT NULL"
    )


def shuffled_totals(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    parts: Sequence[int] | None = None,
    report_errors: bool = False,
) -> DataFrame:
    """Compute ``manifest_totals`` by shuffling n-grams. Supports any corpus size and any model."""
    doc_ngrams = sightings(manifest, keys, model, settings, report_errors)
    return (
        _aggregate_pivoted_totals(doc_ngrams, keys, parts)
        if parts
        else sum_partials(compute_partials(doc_ngrams, keys), keys)
    )


def route_by_corpus_size(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    local_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``local_fn`` to corpora that can be aggregated in a single task, and ``distributed_fn`` to the rest."""
    if not isinstance(model, WordListModel):
        return distributed_fn(manifest)
    max_bytes = ngrams.MAX_GATHERED_BYTES
    return by_group_size(
        manifest,
        keys,
        ngrams.TEXT_BYTES,
        max_bytes,
        local_fn,
        distributed_fn,
        ngrams.TASK_BYTES,
    )


def manifest_totals(
    manifest: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    parts: Sequence[int] | None = None,
    report_errors: bool = False,
    word_sums: bool = False,
) -> DataFrame:
    """Compute the totals of every corpus in a manifest. ``report_errors`` adds the rows read by ``reported_errors``.

    With a word list model, each small corpus is aggregated within a task. The n-grams of all other corpora are shuffled
    twice, or once if all corpora share the same few parts and these are passed as ``parts``.

    ``word_sums`` adds ``log_word_freq`` from ``gathered_totals`` (null for other corpora), saving a lookup in scoring.
    """

    def aggregate_distributed(rows: DataFrame) -> DataFrame:
        totals = shuffled_totals(rows, keys, model, settings, parts, report_errors)
        return (
            totals.selectExpr("*", "double(null) AS log_word_freq")
            if word_sums
            else totals
        )

    def aggregate_locally(rows: DataFrame) -> DataFrame:
        return gathered_totals(rows, keys, model, settings, report_errors, word_sums)

    return route_by_corpus_size(
        manifest, keys, model, aggregate_locally, aggregate_distributed
    )


def manifest_partials(
    manifest: DataFrame, keys: list[str], model: Model, settings: Settings
) -> DataFrame:
    """Compute a manifest's partials (see ``compute_partials``) by aggregating each part as a separate corpus."""
    keyed_by_part = manifest.withColumns({"_part": F.col("part"), "part": F.lit(1)})
    totals = manifest_totals(
        keyed_by_part, [*keys, "_part"], model, settings, parts=[1]
    )
    return totals.withColumnsRenamed(
        {"_part": "part", "ngram_freq": "freq", "ngram_contrib": "contrib"}
    )


def reported_errors(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Return one ``error`` for each corpus where the model or pattern raised an exception on a document."""
    return (
        totals.filter(F.col("ngram_len") == ERROR_LENGTH)
        .groupBy(*keys)
        .agg(F.min("ngram").alias("error"))
    )


def is_valid_partial(value: str) -> Column:
    """Check that a row from a partial file has an n-gram and a positive, finite ``value`` column."""
    is_valid = F.expr(f"ngram IS NOT NULL AND ngram_len >= 1 AND {value} > 0")
    return is_valid & is_finite(F.col(value).cast("double"))


def union_partials(frequencies: DataFrame, contributions: DataFrame) -> DataFrame:
    """Union the valid rows of the frequency and contribution partial files. Supports streaming input."""
    frequencies, contributions = (
        rows.filter(is_valid_partial(value))
        for rows, value in ((frequencies, "freq"), (contributions, "contrib"))
    )
    return frequencies.unionByName(contributions, allowMissingColumns=True)
