"""Jobs that approximate corpus statistics with bounded error, at far lower cost than exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.operators import ngrams, sketches
from keyloom.operators.groups import spread
from keyloom.plans.counting import read_archived_scores
from keyloom.sources.inputs import read_table

__all__ = ["approx_distinct_ngrams", "approx_frequent_ngrams", "approx_score_quantiles"]


def _read_source_contexts(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    texts = spread(read_table(spark, data_dir, "source_texts")).select(*keys, "text")
    return ngrams.explode_contexts(texts, keys)


def approx_distinct_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct n-grams per feed and length, to size a run and choose its maximum length."""
    return sketches.distinct_ngrams(
        _read_source_contexts(spark, data_dir, ["feed"]), ["feed"], Settings.max_length
    )


def approx_frequent_ngrams(
    spark: SparkSession, data_dir: str, one_in: int = 2000
) -> DataFrame:
    """Find every n-gram with a relative frequency of at least ``1 / one_in`` for its length, across all feeds.

    The estimation error is less than half that threshold, and n-grams below half the threshold are never reported.
    """
    return sketches.frequent_ngrams(
        _read_source_contexts(spark, data_dir, []), Settings.max_length, 2 * one_in
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each corpus's score quantiles, within 0.1% rank error, to help choose a top-k cutoff."""
    by_corpus = (
        read_archived_scores(spark, data_dir)
        .dropna(subset="score")
        .groupBy("corpus_id")
    )
    summary = by_corpus.agg(
        F.expr("count(*) AS phrases"),
        F.expr("max(score) AS best_score"),
        F.percentile_approx("score", [0.5, 0.9, 0.99], 1000).alias("at"),
    )
    return summary.selectExpr(
        "corpus_id",
        "phrases",
        "best_score",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )
