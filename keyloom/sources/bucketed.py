"""N-gram totals stored as a bucketed Spark table, so joins and aggregations by n-gram read it without a shuffle."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom import filesystem
from keyloom.sources.layouts import TOTALS

_KEY_COLUMNS = list(TOTALS.key)
_VERSION_PATTERN = re.compile(r".*/(\d+)-(\d+)buckets-\w+")


class BucketedTotals:
    """Versioned, immutable snapshots of the totals in a folder, with one catalog table per version.

    A merge rewrites the table without shuffling its existing rows, so it suits increments that touch most corpora.
    The first version has one bucket per shuffle partition, and later versions keep that bucket count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = filesystem.qualify_path(spark, folder)

    def _latest(self) -> tuple[str | None, int, int]:
        """Return the path, version number and bucket count of the latest committed version."""
        if not (
            success_markers := filesystem.glob(
                self._spark, f"{self._folder}/*/_SUCCESS"
            )
        ):
            return None, -1, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        path = success_markers[-1].removesuffix("/_SUCCESS")
        return path, *map(int, _VERSION_PATTERN.fullmatch(path).groups())

    def read(self) -> DataFrame:
        """Read the current totals, registering their table in the catalog if it is missing (e.g. after a restart)."""
        path, _, num_buckets = self._latest()
        if path is None:
            return self._spark.createDataFrame([], TOTALS.schema).limit(0)
        key = ", ".join(_KEY_COLUMNS)
        location = re.sub(r"['\\]", r"\\\g<0>", path)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table_name(path)} ({TOTALS.schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return self._spark.table(_table_name(path))

    def plus(self, increment: DataFrame) -> DataFrame:
        """Return the totals with ``increment`` added. Only the increment is shuffled, to match the bucketing."""
        delta = increment.selectExpr(
            *_KEY_COLUMNS, "ngram_freq AS added_freq", "ngram_contrib AS added_contrib"
        )
        sum_exprs = map(
            "coalesce(ngram_{0} + added_{0}, ngram_{0}, added_{0}) AS ngram_{0}".format,
            ("freq", "contrib"),
        )
        joined = self.read().join(
            delta.repartition(self._latest()[2], *_KEY_COLUMNS), _KEY_COLUMNS, "full"
        )
        return joined.selectExpr(*_KEY_COLUMNS, *sum_exprs)

    def merge(self, increment: DataFrame, version: int) -> None:
        """Write ``plus(increment)`` as ``version``, unless that version or a later one already exists."""
        _, latest_version, num_buckets = self._latest()
        if version > latest_version:
            path = (
                f"{self._folder}/{version:09d}-{num_buckets}buckets-{uuid.uuid4().hex}"
            )
            writer = (
                self.plus(increment)
                .write.bucketBy(num_buckets, *_KEY_COLUMNS)
                .sortBy(*_KEY_COLUMNS)
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.saveAsTable(_table_name(path), "parquet", path=path)


def _table_name(path: str) -> str:
    return f"keyloom_totals_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
