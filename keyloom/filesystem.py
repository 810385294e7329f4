"""File operations for any Hadoop-compatible file system (HDFS, object store or local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that all Spark components resolve it the same way."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a directory recursively, including hidden and empty files."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def versions(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return sorted (path, size, modification time) tuples for the files that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in statuses
    )


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory without overwriting the target or deleting the source."""
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve(spark, source),
        *_resolve(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )
