"""Streaming jobs that ingest documents incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig
from keyloom.functions.common import run_epoch
from keyloom.models import Model
from keyloom.operators.extraction import document_keyphrases
from keyloom.operators.manifests import with_object_corpus
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model, read_stream
from keyloom.sources.tables import Output
from keyloom.streaming.runner import (
    process_available_batches,
    process_available_objects,
    get_new_objects,
)

__all__ = ["backfill_objects", "stream_document_keyphrases", "stream_upsert_documents"]


def backfill_objects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "",
    max_files: int | None = None,
) -> DataFrame:
    """Ingest each stored object under a key prefix exactly once and record an event for it."""
    tables = Output(spark, output)
    ingested_table = tables[layouts.INGESTED_OBJECTS]
    events_table = tables[layouts.INGEST_EVENTS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Write the events last: they mark keys as processed, and a retried batch must see the same objects as new.
        new_objects_df = ingested_table.write(
            with_object_corpus(get_new_objects(batch_df, events_table, "object_key")),
            label,
        )
        events_table.write(
            new_objects_df.select(
                "object_key", F.lit("ingested").alias("event"), run_epoch()
            ),
            label,
        )

    process_available_objects(
        tables, data_dir, "text_objects", "backfill", process_batch, prefix, max_files
    )
    return ingested_table.read()


def _get_latest_documents(rows: DataFrame) -> DataFrame:
    record = F.struct(
        "arrived_at",
        "file_id",
        "feed",
        "text",
        "timestamp_ms",
        "language_code",
        "country_code",
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max(record).alias("latest"))
        .select("doc_id", "latest.*")
    )


def stream_upsert_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each document as new, redelivered or updated source rows arrive."""
    tables = Output(spark, output)
    documents_table = tables[layouts.CURRENT_DOCUMENTS]
    stream_df = read_stream(spark, data_dir, "source_texts", max_files)
    process_available_batches(
        stream_df,
        tables,
        "documents",
        lambda batch_df, label: documents_table.merge(
            batch_df, _get_latest_documents, label
        ),
    )
    return documents_table.read().drop("arrived_at")


def stream_document_keyphrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    max_files: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract the keyphrases of each text object as it arrives.

    An object is marked FAILED, with the reason, if it yields no keyphrases or the model or tag pattern raises an error.
    """
    job_config, tables, model = (
        JobConfig().updated(config),
        Output(spark, output),
        read_model(spark, data_dir, model),
    )
    results_table = tables[layouts.OBJECT_KEYPHRASES]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_objects_df = get_new_objects(batch_df, results_table, "object_key")
        results_df = document_keyphrases(
            new_objects_df, ["object_key"], model, job_config.settings
        ).selectExpr(
            "object_key",
            "if(size(keyphrases) > 0, 'READY', 'FAILED') AS state",
            "if(size(keyphrases) > 0, null, nvl(error, 'yields no keyphrase')) AS reason",
            "keyphrases.ngram AS keyphrases",
            "keyphrases.score AS scores",
        )
        results_table.write(results_df.select("*", run_epoch()), label)

    process_available_objects(
        tables,
        data_dir,
        "text_objects",
        "keyphrases",
        process_batch,
        job_config.source_prefix,
        max_files,
    )
    return results_table.read().select("object_key", "state", "keyphrases")
