"""Readers for the input tables of a data folder, using explicit schemas.

Each table is read from ``NAME.parquet``. Tables that represent files may instead be a folder ``NAME`` of raw files,
which is read into the same columns. The output folder of an upstream job is also a valid data folder. Any
``data_dir`` argument also accepts a list of folders, in which case each table is read from the first folder that
contains it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom import filesystem
from keyloom.functions.decoding import utf8_text
from keyloom.models import Model, WordListModel
from keyloom.sources import files, published
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import Output

# Maximum bytes per micro-batch when a stream catches up on a large backlog.
MAX_BATCH_BYTES = 256 << 30

# Tables with one row per file, mapped to their (path, content) column names.
WHOLE_FILE_TABLES = {
    "text_objects": ("object_key", "text"),
    "gold_objects": ("object_key", "body"),
    "dataset_files": ("file_path", "file_bytes"),
}

# Columns that identify one version of a source file.
SOURCE_COLUMNS = ["source", "stored_at"]

_LINE_READERS = {
    "stored_keyphrases": files.read_tag_folders,
    "freq_partials": lambda spark, folder: files.read_partitioned_partials(
        spark, folder, "freq", "bigint"
    ),
    "contrib_partials": lambda spark, folder: files.read_partitioned_partials(
        spark, folder, "contrib", "double"
    ),
}


def _normalize_data_dirs(data_dir: str | Sequence[str]) -> Sequence[str]:
    return data_dir if isinstance(data_dir, list | tuple) else [data_dir]


def files_as_table(whole_files: DataFrame, name: str) -> DataFrame:
    """Map whole-file rows to the columns of one of the ``WHOLE_FILE_TABLES``."""
    path_col, content_col = WHOLE_FILE_TABLES[name]
    content = (
        F.col("file_bytes") if content_col == "file_bytes" else utf8_text("file_bytes")
    )
    return whole_files.select(
        F.col("file_path").alias(path_col), content.alias(content_col), "modified_at"
    )


def _resolve_table_source(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> str | DataFrame:
    """Return the path to a table's Parquet data or raw files, or a DataFrame if an upstream job published it."""
    for folder in _normalize_data_dirs(data_dir):
        if filesystem.exists(spark, f"{folder}/{name}.parquet"):
            return f"{folder}/{name}.parquet"
        if (df := published.read_as_input(Output(spark, folder), name)) is not None:
            return df
        if name in WHOLE_FILE_TABLES | _LINE_READERS and filesystem.exists(
            spark, f"{folder}/{name}"
        ):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"there is no table {name} in {data_dir}")


def read_table(
    spark: SparkSession, data_dir: str | Sequence[str], name: str, prefix: str = ""
) -> DataFrame:
    """Read an input table. For whole-file tables, only paths starting with ``prefix`` are listed and read."""
    if isinstance(source := _resolve_table_source(spark, data_dir, name), DataFrame):
        df = source
    elif source.endswith(".parquet"):
        df = spark.read.schema(SCHEMAS[name]).parquet(source)
    elif name in WHOLE_FILE_TABLES:
        df = files_as_table(files.read_whole_files(spark, source, prefix), name)
    else:
        df = _LINE_READERS[name](spark, source)
    return (
        df.filter(F.col(WHOLE_FILE_TABLES[name][0]).startswith(prefix))
        if prefix
        else df
    )


def read_with_sources(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> tuple[DataFrame, DataFrame]:
    """Return a line-based table's source files (listed without opening them) and rows, both with ``SOURCE_COLUMNS``.

    A table published by an upstream job is treated as a single file that is new on every call.
    """
    if isinstance(source := _resolve_table_source(spark, data_dir, name), DataFrame):
        source_files = spark.range(1)
        source_exprs = [
            f"xxhash64('{uuid.uuid4()}') AS source",
            "timestamp_seconds(0) AS stored_at",
        ]
    else:
        source_files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(source)
        )
        version_expr = "xxhash64(_metadata.file_path, _metadata.file_size) AS source"
        source_exprs = [version_expr, "_metadata.file_modification_time AS stored_at"]
    return source_files.selectExpr(*source_exprs), read_table(
        spark, data_dir, name
    ).selectExpr("*", *source_exprs)


def find_raw_folder(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> str | None:
    """Return the folder containing a table's raw files, or None if the table is stored another way."""
    source = _resolve_table_source(spark, data_dir, name)
    return (
        source if isinstance(source, str) and not source.endswith(".parquet") else None
    )


def find_parquet_folder(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> str:
    """Return the first data folder that contains ``NAME.parquet``."""
    for folder in _normalize_data_dirs(data_dir):
        if filesystem.exists(spark, f"{folder}/{name}.parquet"):
            return folder
    raise FileNotFoundError(f"there is no {name}.parquet in {data_dir}")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files as they arrive, at most ``max_files`` per micro-batch."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # Use a glob so the path can refer to either a single file or a folder.
    path = f"{find_parquet_folder(spark, data_dir, name)}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(path)


def read_model(spark: SparkSession, data_dir: str, own: Model | None = None) -> Model:
    """Return the custom model ``own`` if provided, otherwise the data folder's word list model."""
    return own or WordListModel(read_table(spark, data_dir, "word_model"))
