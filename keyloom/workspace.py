"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without the setting: it gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="keyloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            checkpoint_dir = f"file:{temp_dir}"
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return filesystem.qualify_path(
        spark, f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to avoid recomputing it when it is reused or iterated on."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this when the result is much larger or smaller than its input.

    A checkpoint from ``materialize`` inherits the size that Spark estimated from the input. A Parquet table is
    planned using its actual size, so it is broadcast if and only if it is small.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "intermediate")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
