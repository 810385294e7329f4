"""Helpers for running a file stream until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.groups import join_texts, large_groups, split_groups
from keyloom.sources import inputs
from keyloom.sources.files import stream_whole_files
from keyloom.sources.tables import Output, Table
from keyloom.workspace import materialize_as_table

BatchHandler = Callable[[DataFrame, str], object]


def process_available_batches(
    stream: DataFrame, tables: Output, name: str, handler: BatchHandler
) -> None:
    """Call ``handler(batch, label)`` for every unprocessed micro-batch.

    An interrupted batch is replayed with the same rows and the same label. A handler that uses this label as
    the idempotency key for its writes therefore applies each batch to each table exactly once.
    """
    writer = stream.writeStream.outputMode("update").trigger(availableNow=True)
    writer = writer.option("checkpointLocation", f"{tables.folder}/progress/{name}")
    writer.foreachBatch(
        lambda batch, batch_id: handler(batch, f"{name}-{batch_id}")
    ).start().awaitTermination()


def process_available_objects(
    tables: Output,
    data_dir: str,
    table: str,
    name: str,
    handler: BatchHandler,
    prefix: str,
    max_files: int | None,
) -> None:
    """Run ``process_available_batches`` on the objects under a path prefix, read from a table or from raw files."""
    spark = tables.spark
    key_col = inputs.WHOLE_FILE_TABLES[table][0]
    if (raw_folder := inputs.find_raw_folder(spark, data_dir, table)) is None:
        stream = inputs.read_stream(spark, data_dir, table, max_files)
        process_available_batches(
            stream.filter(F.col(key_col).startswith(prefix)), tables, name, handler
        )
        return
    files = stream_whole_files(
        spark, raw_folder, f"{tables.folder}/listings/{name}", prefix, max_files
    )
    # Materialize each batch: a handler may scan it several times, and each scan would reopen every file.
    stream = inputs.files_as_table(files, table)
    name = f"{name}_files"
    process_available_batches(
        stream,
        tables,
        name,
        lambda batch, label: handler(materialize_as_table(batch), label),
    )


def get_new_objects(objects: DataFrame, seen: Table, key_col: str) -> DataFrame:
    """Drop objects whose key is in ``seen`` and deduplicate the rest across files, keeping the earliest modified.

    Only the buckets containing the batch's keys are read, and contents are compared only for duplicate keys.
    """
    if seen.labels():
        objects = join_texts(
            objects,
            seen.read_matching(objects.select(key_col)).select(key_col),
            [key_col],
            "left_anti",
        )
    if (duplicate_keys := large_groups(objects, [key_col], "count(*) > 1")) is None:
        return objects
    unique, duplicates = split_groups(objects, duplicate_keys)
    earliest = F.min(
        F.struct("modified_at", *objects.drop(key_col, "modified_at").columns)
    )
    return unique.unionByName(
        duplicates.groupBy(key_col)
        .agg(earliest.alias("first"))
        .select(key_col, "first.*")
    )
