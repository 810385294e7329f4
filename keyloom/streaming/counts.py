"""Streaming jobs that incrementally update counts and the rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.models import Model
from keyloom.operators import metrics, ngrams, scoring, selection
from keyloom.operators.candidates import candidates
from keyloom.operators.groups import has_split_per_core, top_per_group
from keyloom.operators.manifests import row_manifest
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.plans.manifests import DEFAULT_TABLE_CONFIG, select_feed_documents
from keyloom.sources import layouts
from keyloom.sources.bucketed import BucketedTotals
from keyloom.sources.inputs import read_model, read_stream, read_table
from keyloom.sources.tables import Output
from keyloom.streaming.runner import process_available_batches

__all__ = [
    "stream_daily_candidates",
    "stream_feed_ngram_metrics",
    "stream_ngram_totals",
    "stream_top_phrases",
    "stream_word_frequencies",
]


def stream_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain running word frequencies per feed in streaming state. Each micro-batch upserts the changed counts."""
    tables = Output(spark, output)
    frequencies_table = tables[layouts.WORD_FREQUENCIES]
    stream_df = read_stream(spark, data_dir, "source_texts", max_files)
    if not has_split_per_core(read_table(spark, data_dir, "source_texts")):
        stream_df = stream_df.repartition(spark.sparkContext.defaultParallelism)
    # A retried batch must be re-executed to commit its state. It holds running totals, so the write is idempotent.
    process_available_batches(
        ngrams.word_counts(stream_df, ["feed"]),
        tables,
        "words",
        lambda totals_df, _: frequencies_table.write(totals_df),
    )
    return frequencies_table.read()


def stream_daily_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_k: int = Settings.top_k,
    max_files: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Track each UTC day's most frequent multi-word candidates per language.

    All counts are retained, so late-arriving rows can still move a phrase into an earlier day's top k.
    """
    tables, model, group_keys = (
        Output(spark, output),
        read_model(spark, data_dir, model),
        ["language_code", "epoch_day"],
    )
    counts_table = tables[layouts.DAILY_COUNTS]
    rankings_table = tables[layouts.DAILY_LISTS]

    def sum_occurrences(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy(*group_keys, "ngram").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_table.merge(
            candidates(batch_df, group_keys, model, Settings()).filter("ngram_len > 1"),
            sum_occurrences,
            label,
        )
        affected_df = counts_table.read_touched(label, group_keys)
        rankings_table.write(
            top_per_group(
                affected_df,
                group_keys,
                [F.desc("occurrences"), "ngram"],
                top_k,
                "freq_rank",
            ),
            label,
        )

    stream_df = read_stream(spark, data_dir, "source_texts", max_files)
    epoch_day_sql = (
        "timestamp_ms div 86400000 - int(timestamp_ms % 86400000 < 0) AS epoch_day"
    )
    stream_df = stream_df.filter(
        "text IS NOT NULL AND timestamp_ms IS NOT NULL AND language_code IS NOT NULL"
    )
    process_available_batches(
        stream_df.selectExpr("language_code", epoch_day_sql, "text"),
        tables,
        "days",
        process_batch,
    )
    return rankings_table.read()


def stream_feed_ngram_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    max_files: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Incrementally update each feed's n-gram frequencies and contributions.

    A late-arriving row can become the first in its part to contain a phrase, changing or cancelling the phrase's
    weight. The parts affected by a batch are therefore recomputed, and their n-grams re-aggregated across all parts.
    """
    job_config, tables, model = (
        DEFAULT_TABLE_CONFIG.updated(config),
        Output(spark, output),
        read_model(spark, data_dir, model),
    )
    manifest_table = tables[layouts.STREAMED_MANIFEST]
    partials_table = tables[layouts.STREAMED_PARTIALS]
    totals_table = tables[layouts.FEED_TOTALS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        manifest_table.write(batch_df, label)
        parts_df = row_manifest(
            manifest_table.read_touched(label, ["corpus_id", "file_id"]), CORPUS_KEYS
        )
        occurrences_df = metrics.sightings(
            parts_df, CORPUS_KEYS, model, job_config.settings
        )
        # Also store phrases with no weight: they identify totals that may have lost their last contributing part.
        recomputed_df = partials_table.write(
            metrics.part_weights(occurrences_df, CORPUS_KEYS), label
        )
        totals_df = metrics.sum_partials(
            metrics.filter_contributing_weights(
                partials_table.read_touched(label, totals_table.layout.key)
            ),
            CORPUS_KEYS,
        )
        totals_table.write(totals_df, label, replacing=recomputed_df)

    process_available_batches(
        select_feed_documents(
            read_stream(spark, data_dir, "source_texts", max_files), job_config
        ),
        tables,
        "metrics",
        process_batch,
    )
    return totals_table.read().withColumnRenamed("corpus_id", "feed")


def _read_partials_stream(
    spark: SparkSession, data_dir: str, max_files: int | None
) -> DataFrame:
    sources = (
        read_stream(spark, data_dir, name, max_files)
        for name in ("freq_partials", "contrib_partials")
    )
    return metrics.union_partials(*sources)


def stream_ngram_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Merge incoming partial files into a totals table, bucketed so downstream joins on n-gram avoid a shuffle."""
    tables = Output(spark, output)
    totals_table = BucketedTotals(spark, f"{tables.folder}/bucketed_totals")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        totals_table.merge(
            metrics.sum_partials(batch_df, CORPUS_KEYS),
            version=int(label.rpartition("-")[2]),
        )

    process_available_batches(
        _read_partials_stream(spark, data_dir, max_files),
        tables,
        "totals",
        process_batch,
    )
    return totals_table.read()


def stream_top_phrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_k: int = Settings.top_k,
    max_files: int | None = None,
) -> DataFrame:
    """Maintain each corpus's top-k phrases as its partial files arrive in any order.

    A new word count changes the score of every phrase containing that word, so affected corpora are fully rescored.
    """
    tables = Output(spark, output)
    totals_table = tables[layouts.TOTALS]
    rankings_table = tables[layouts.TOP_PHRASES]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        partials_df = batch_df.withColumnsRenamed(
            {"freq": "ngram_freq", "contrib": "ngram_contrib"}
        )
        updated_df = totals_table.merge(
            partials_df, lambda df: metrics.sum_totals(df, CORPUS_KEYS), label
        )
        scores_df = scoring.score_ngrams(
            totals_table.read_touched(label, CORPUS_KEYS), CORPUS_KEYS
        ).dropna(subset="score")
        rankings_table.write(
            selection.top_phrases(scores_df, CORPUS_KEYS, top_k),
            label,
            replacing=updated_df,
        )

    process_available_batches(
        _read_partials_stream(spark, data_dir, max_files),
        tables,
        "phrases",
        process_batch,
    )
    return rankings_table.read()
