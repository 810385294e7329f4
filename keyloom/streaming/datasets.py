"""Streaming job that incrementally ingests labelled dataset files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.groups import join_texts
from keyloom.plans import ingest
from keyloom.sources import layouts
from keyloom.sources.tables import Output
from keyloom.streaming.runner import process_available_objects, get_new_objects
from keyloom.workspace import materialize_as_table

__all__ = ["replay_file_store"]


def _last_value_per_name_sql(entries_sql: str) -> str:
    """Build SQL that returns the last ``value`` for each ``name`` in an array of structs, ordered by name."""
    is_last_sql = "(it, at) -> NOT it.name <=> get(sorted, at + 1).name"
    return f"transform(array(sort_array({entries_sql})), sorted -> filter(sorted, {is_last_sql}))[0].value"


_TOPIC_TEXTS_SQL = """flatten(transform(map_entries(topics), (topic, place) -> transform(
    filter(nvl(map_entries(topic.value.documents), array()), it -> it.value IS NOT NULL),
    (it, entry) -> struct(array(topic.key, it.key) AS name, place AS place, entry AS entry, it.value AS value)
)))"""
_TOPIC_GOLD_SQL = """transform(map_entries(topics), (topic, place) ->
    struct(topic.key AS name, place AS place, nvl(topic.value.keyphrases, array()) AS value)
)"""


def _build_log_entries(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "file_path",
        "size_bytes",
        "kind",
        "kind != 'other' AND reason IS NULL AS ingested",
        f"coalesce({_last_value_per_name_sql(_TOPIC_TEXTS_SQL)}, array_compact(array(text))) AS texts",
        f"coalesce(flatten({_last_value_per_name_sql(_TOPIC_GOLD_SQL)}), keyphrases, array()) AS keyphrases",
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("record").agg(F.max("version").alias("version"))


def _get_latest_topic_records(
    tables: Output, files_df: DataFrame, label: str
) -> ingest.Contents:
    """Return a batch's topic texts and gold lists, excluding those an earlier batch loaded from a newer file."""
    record_keys = {
        layouts.TOPIC_DOCUMENTS: F.array("topic_id", "document_name"),
        layouts.GOLD: F.array("document_id"),
    }
    incoming = {
        layout: df.withColumn("record", F.to_json(record_keys[layout]))
        for layout, df in ingest.topic_records(files_df).items()
    }
    text_versions_df, gold_versions_df = (
        df.select("record", "version") for df in incoming.values()
    )
    latest_df = tables[layouts.TOPIC_VERSIONS].merge(
        text_versions_df.union(gold_versions_df), _get_latest_versions, label
    )
    return {
        layout: join_texts(df, latest_df, latest_df.columns, "left_semi")
        for layout, df in incoming.items()
    }


def replay_file_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "",
    max_files: int | None = None,
) -> DataFrame:
    """Ingest each dataset file under a path prefix once, according to its kind, and return the ingestion log.

    Writes the same records as ``ingest_document_files``, ``ingest_key_files`` and ``ingest_topic_files``, and
    quarantines unreadable files. The log lists every file with its ``kind``, whether it was ``ingested``, and its
    ``texts`` and ``keyphrases``. A restart processes all files not yet logged, regardless of name or modification time.
    """
    tables = Output(spark, output)
    log_table = tables[layouts.REPLAYED_FILES]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        files_df = materialize_as_table(
            ingest.parse_files(get_new_objects(batch_df, log_table, "file_path"))
        )
        records = (
            ingest.document_records(files_df),
            ingest.key_records(files_df),
            _get_latest_topic_records(tables, files_df, label),
        )
        ingest.publish_combined(
            tables,
            [*records, {layouts.UNREADABLE_FILES: files_df.dropna(subset="reason")}],
            label,
        )
        # Write the log last: it marks files as processed, and a retried batch must see the same files as new.
        log_table.write(_build_log_entries(files_df), label)

    process_available_objects(
        tables, data_dir, "dataset_files", "replay", process_batch, prefix, max_files
    )
    return log_table.read()
