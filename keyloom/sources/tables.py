"""Output tables backed by plain Parquet or gzip JSON files, with writes that are safe to retry.

Every write goes to a new ``batch=NUMBER-LABEL`` directory and is committed once its ``_SUCCESS`` marker exists.
Nothing is overwritten or deleted, so writes are atomic for readers. A label is an idempotency key for a unit
of work: writing the same label again is a no-op. Each table supports one writer at a time.

A batch labelled ``snapshot`` holds the full table, or the full contents of each bucket it includes. The data it
supersedes is no longer read, except for the success markers.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom import filesystem
from keyloom.config import require
from keyloom.operators.groups import repartition_for_compute, join_skewed
from keyloom.session import run_in_parallel
from keyloom.sources import files, line_files
from keyloom.workspace import materialize_as_table, new_folder

# A keyed table, or a bucket of any table, is compacted into one batch when it has more live batches than this.
MAX_LIVE_BATCHES = 64

# Spark config key for a new table's bucket count (default: one per core). Existing tables keep their bucket count.
BUCKETS_SETTING = "spark.keyloom.buckets"

# Maximum number of values in an IN filter.
MAX_FILTER_VALUES = 200

# File systems create subdirectories of the same parent serially, regardless of task parallelism. A file-per-key
# write with more rows than this therefore shards its directories across several ``lot=N`` parents.
MAX_FLAT_ROWS = 100_000
_LOTS = 256

_SNAPSHOT = "snapshot"
_FILE_INDEX = "_index/files"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {"parquet": {}, "json": {"compression": "gzip"}}


@dataclass(frozen=True)
class Layout:
    """The schema and storage layout of a table.

    A write upserts by ``key``, or replaces all rows if ``replaced_whole`` is set; otherwise it appends.
    ``lookup_by`` hash-buckets rows on those columns: a point lookup then reads one directory, without needing a
    partition for each of millions of values, and an incremental update reads only the affected buckets.
    ``sort_by`` needs no shuffle, and enables Parquet data skipping for filters on that column. In a keyed
    table it must be a key column.

    ``file_per_key`` is for JSON tables with very many partitions, whose ``partition_by`` values are path-safe.
    Tasks then read and write the files directly, unless the store is only accessible from the JVM.
    """

    name: str
    schema: str
    format: str = "parquet"
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    lookup_by: tuple[str, ...] = ()
    sort_by: str | None = None
    replaced_whole: bool = False
    file_per_key: bool = False


class Table:
    """A table in an output folder."""

    def __init__(self, spark: SparkSession, output: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.folder = f"{output}/{layout.name}"
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(layout.schema)
        }
        self._columns = list(self._types)
        self._key = list(layout.key)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [_parse_batch_label(batch) for batch in self._finished()]

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, excluding snapshots."""
        return next(
            (label for label in reversed(self.labels()) if label != _SNAPSHOT), None
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._current(F.lit(True))

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows written under ``label``."""
        paths = [
            f"{self.folder}/batch={batch}"
            for batch in self._finished()
            if _parse_batch_label(batch) == label
        ]
        return self._load(paths).select(*self._columns)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows, semi-joined with ``keys_df`` on all of its columns."""
        df = self._current(self._skipping_filter(keys_df), self._buckets_of(keys_df))
        return join_skewed(df, keys_df.distinct(), keys_df.columns, "left_semi").select(
            *self._columns
        )

    def read_touched(self, label: str, columns: Sequence[str]) -> DataFrame:
        """Return the current rows of every group, keyed by ``columns``, affected by the write under ``label``."""
        if self.labels() == [label]:
            return self.read()
        return self.read_matching(self.read_batch(label).select(*columns))

    def lookup(self, *values: object) -> DataFrame:
        """Return the current rows whose ``lookup_by`` columns equal ``values``."""
        pairs = zip(self.layout.lookup_by, values, strict=True)
        literals = {name: F.lit(value).cast(self._types[name]) for name, value in pairs}
        condition = F.col("bucket") == F.pmod(F.xxhash64(*literals.values()), "buckets")
        for name, value in literals.items():
            condition &= F.col(name) == value
        return self._current(condition)

    def write(
        self,
        rows: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Write rows and return them as read back from storage. For a keyed table this is an upsert.

        Existing rows whose keys are in ``replacing`` are also deleted, even if no new rows replace them.
        """
        if self.layout.replaced_whole:
            self._save(rows, self._next_batch(_SNAPSHOT))
            return self.read()
        label = label or uuid.uuid4().hex
        require(
            bool(re.fullmatch(r"[\w.-]+", label)) and label != _SNAPSHOT,
            f"{label!r} cannot be a label",
        )
        if label not in self.labels():
            committed_count = len(self._finished())
            batch = self._next_batch(label)
            if replacing is not None and committed_count:
                self.conform(replacing, self._key).distinct().write.parquet(
                    f"{self.folder}/replaced/batch={batch}"
                )
            self._save(rows, batch)
            if (
                self._key or self.layout.lookup_by
            ) and committed_count >= MAX_LIVE_BATCHES:
                self._compact()
        return self.read_batch(label)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Combine new rows with the stored rows for their keys and upsert them. ``combine`` must be associative."""
        rows = combine(self.conform(rows))
        committed_labels = self.labels()
        if committed_labels and label not in committed_labels:
            rows = materialize_as_table(rows)
            rows = combine(
                rows.unionByName(self.read_matching(rows.select(*self._key)))
            )
        return self.write(rows, label)

    def conform(self, rows: DataFrame, names: Sequence[str] = ()) -> DataFrame:
        """Select the table's columns, or only ``names``, and cast them to the types in the table schema."""
        return rows.selectExpr(
            *(
                f"cast({name} AS {self._types[name]}) AS {name}"
                for name in names or self._columns
            )
        )

    def _skipping_filter(self, keys_df: DataFrame) -> Column:
        """Build a pushdown predicate covering all requested keys, so incremental reads skip unrelated old files."""
        sort_col = self.layout.sort_by
        if sort_col not in keys_df.columns:
            return F.lit(True)
        lowest_values = [
            row[0]
            for row in keys_df.select(sort_col)
            .distinct()
            .orderBy(sort_col)
            .head(MAX_FILTER_VALUES)
        ]
        in_filter = F.col(sort_col).isin(lowest_values)
        return (
            in_filter
            if len(lowest_values) < MAX_FILTER_VALUES
            else in_filter | (F.col(sort_col) > lowest_values[-1])
        )

    def _batches(self, pattern: str) -> list[str]:
        paths = filesystem.glob(self.spark, f"{self.folder}/{pattern}")
        return list(map(_parse_batch_name, paths))

    def _finished(self) -> list[str]:
        return self._batches("batch=*/_SUCCESS")

    def _bucket_count(self) -> int:
        for batch in self._finished():
            for path in filesystem.glob(
                self.spark, f"{self.folder}/batch={batch}/buckets=*"
            ):
                return int(path.rpartition("=")[2])
        return int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def _buckets_of(self, keys_df: DataFrame) -> list[int] | None:
        """Return the buckets that the keys hash to, or None if their columns don't determine a bucket."""
        if not self.layout.lookup_by or not set(self.layout.lookup_by) <= set(
            keys_df.columns
        ):
            return None
        lookup_df = self.conform(keys_df, self.layout.lookup_by)
        buckets_df = lookup_df.select(
            F.pmod(F.xxhash64(*lookup_df.columns), F.lit(self._bucket_count()))
        )
        return [row[0] for row in buckets_df.distinct().collect()]

    def _live(self, buckets: Sequence[int] | None = None) -> dict[int, list[str]]:
        """Map each bucket to its paths from its latest snapshot onward. An unbucketed table counts as one bucket."""
        committed = self._finished()
        paths_by_bucket = defaultdict(list)
        if not self.layout.lookup_by or (buckets is None and len(committed) < 2):
            paths_by_bucket[0] = [f"{self.folder}/batch={batch}" for batch in committed]
        else:
            # List batches backwards one snapshot at a time, and only for buckets not yet covered by a snapshot.
            pending_buckets = set(
                range(self._bucket_count()) if buckets is None else buckets
            )
            while committed and pending_buckets:
                start = _find_last_snapshot_index(committed)
                pattern = f"batch={_build_glob_alternation(committed[start:])}/buckets=*/bucket={_build_glob_alternation(pending_buckets)}"
                for path in reversed(
                    filesystem.glob(self.spark, f"{self.folder}/{pattern}")
                ):
                    paths_by_bucket[bucket := int(path.rpartition("=")[2])].insert(
                        0, path
                    )
                    if _parse_batch_label(_parse_batch_name(path)) == _SNAPSHOT:
                        pending_buckets.remove(bucket)
                del committed[start:]
        for paths in paths_by_bucket.values():
            del paths[: _find_last_snapshot_index(map(_parse_batch_name, paths))]
        return paths_by_bucket

    def _compact(self) -> None:
        if buckets_to_compact := [
            bucket
            for bucket, paths in self._live().items()
            if len(paths) > MAX_LIVE_BATCHES
        ]:
            self._save(
                self._current(F.lit(True), buckets_to_compact),
                self._next_batch(_SNAPSHOT),
            )

    def _next_batch(self, label: str) -> str:
        # Never reuse an uncommitted attempt's number, so its files can't be mistaken for part of a later batch.
        existing_batches = self._batches("batch=*") + self._batches("replaced/batch=*")
        number = (
            max((int(batch.partition("-")[0]) for batch in existing_batches), default=0)
            + 1
        )
        return f"{number:09d}-{label}"

    def _save(self, rows: DataFrame, batch: str) -> None:
        rows = self.conform(rows)
        partition_cols = list(self.layout.partition_by)
        if uri := self._uri_for_tasks():
            return self._save_file_per_key(rows, batch, uri)
        if self.layout.file_per_key:
            # Creating a directory costs more than writing its few rows, so parallelism must not depend on data size.
            rows = repartition_for_compute(rows, self._key)
        if self.layout.lookup_by:
            num_buckets = self._bucket_count()
            bucket_sql = f"pmod(xxhash64({', '.join(self.layout.lookup_by)}), {num_buckets}) AS bucket"
            rows = rows.selectExpr("*", f"{num_buckets} AS buckets", bucket_sql).hint(
                "rebalance", "bucket"
            )
            partition_cols += ["buckets", "bucket"]
        if self.layout.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, self.layout.sort_by)
        writer = rows.write.format(self.layout.format).options(
            **_FORMAT_OPTIONS[self.layout.format]
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(partition_cols).save(f"{self.folder}/batch={batch}")

    def _uri_for_tasks(self) -> str | None:
        """Return the table's URI if tasks should access its files directly, otherwise None."""
        if self.layout.file_per_key and files.is_readable_by_executors(
            uri := filesystem.qualify_path(self.spark, self.folder)
        ):
            return uri
        return None

    def _save_file_per_key(self, rows: DataFrame, batch: str, uri: str) -> None:
        partition_dirs = [
            F.concat(F.lit(f"{name}="), name) for name in self.layout.partition_by
        ]
        if rows.limit(MAX_FLAT_ROWS + 1).count() > MAX_FLAT_ROWS:
            partition_dirs.insert(
                0,
                F.concat(
                    F.lit("lot="), F.pmod(F.xxhash64(*partition_dirs), F.lit(_LOTS))
                ),
            )
        file_name = F.concat(
            F.sha2(F.to_json(F.struct(*self._key)), 256), F.lit(".json.gz")
        )
        path = F.concat_ws(
            "/", F.lit(f"batch={batch}"), *partition_dirs, file_name
        ).alias("file_path")
        record = F.struct(*rows.drop(*self.layout.partition_by).columns)
        filled_df = rows.fillna(_NULL_PARTITION, list(self.layout.partition_by))
        sorted_df = repartition_for_compute(filled_df, self._key).sortWithinPartitions(
            *self._key, *self.layout.partition_by, *self._columns
        )
        lines_df = sorted_df.select(path, F.to_json(record).alias("line"))
        line_files.write_lines(
            lines_df, uri, f"{self.folder}/batch={batch}/{_FILE_INDEX}"
        )
        filesystem.write_new_file(
            self.spark, f"{self.folder}/batch={batch}/_SUCCESS", b""
        )

    def _load_file_per_key(self, index_paths: list[str], uri: str) -> DataFrame:
        path_segments = [
            (1, "batch"),
            *enumerate(self.layout.partition_by, -1 - len(self.layout.partition_by)),
        ]
        partition_exprs = {
            name: f"substr(split_part(file_path, '/', {pos}), {len(name) + 2})"
            for pos, name in path_segments
        }
        data_schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in self._types.items()
            if name not in partition_exprs
        )
        # Use a generator so each line is parsed only once, however many filters reference its fields.
        record = F.inline(
            F.array(F.from_json("line", data_schema, {"mode": "FAILFAST"}))
        )
        partition_cols = (
            F.expr(f"nullif({expr}, '{_NULL_PARTITION}') AS {name}")
            for name, expr in partition_exprs.items()
        )
        return (
            line_files.read_lines(self.spark, uri, index_paths)
            .select(record, *partition_cols)
            .select(*self._columns, "batch")
        )

    def _load(self, paths: list[str]) -> DataFrame:
        schema = f"{self.layout.schema}, batch string" + (
            ", buckets int, bucket int" if self.layout.lookup_by else ""
        )
        if not paths:
            return self.spark.sql(
                f"SELECT inline(cast(null AS array<struct<{schema}>>)) LIMIT 0"
            )
        index_paths = [f"{path}/{_FILE_INDEX}" for path in paths]
        if (uri := self._uri_for_tasks()) and all(
            filesystem.exists(self.spark, path) for path in index_paths
        ):
            return self._load_file_per_key(index_paths, uri)
        return self.spark.read.load(
            paths, self.layout.format, schema, basePath=self.folder, mode="FAILFAST"
        )

    def _current(
        self, condition: Column, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        live_paths = [paths for paths in self._live(buckets).values() if paths]
        df = self._load([path for paths in live_paths for path in paths]).filter(
            condition
        )
        if not self._key or not live_paths:
            return df.select(*self._columns)
        # Scan only the later delta batches, which are usually small, for keys that supersede older rows.
        delta_paths = [path for paths in live_paths for path in paths[1:]]
        oldest_batch = min(_parse_batch_name(paths[0]) for paths in live_paths)
        tombstone_batches = {
            batch for batch in self._batches("replaced/batch=*") if batch > oldest_batch
        } & set(self._finished())
        if delta_paths or tombstone_batches:
            changed_keys_df = (
                self._load(delta_paths).filter(condition).select(*self._key, "batch")
            )
            if tombstone_batches:
                base_path = f"{self.folder}/replaced"
                reader = self.spark.read.schema(changed_keys_df.schema).option(
                    "basePath", base_path
                )
                changed_keys_df = changed_keys_df.unionByName(
                    reader.parquet(
                        *(
                            f"{base_path}/batch={batch}"
                            for batch in sorted(tombstone_batches)
                        )
                    )
                )
            latest_batch_df = changed_keys_df.groupBy(*self._key).agg(
                F.max("batch").alias("newest")
            )
            df = join_skewed(df, latest_batch_df, self._key, "left").filter(
                "newest IS NULL OR batch >= newest"
            )
        return df.select(*self._columns)


def _parse_batch_name(path: str) -> str:
    return path.rpartition("batch=")[2].partition("/")[0]


def _parse_batch_label(batch: str) -> str:
    return batch.partition("-")[2]


def _find_last_snapshot_index(batches: Iterable[str]) -> int:
    return max(
        (
            i
            for i, batch in enumerate(batches)
            if _parse_batch_label(batch) == _SNAPSHOT
        ),
        default=0,
    )


def _build_glob_alternation(names: Iterable[object]) -> str:
    return "{" + ",".join(map(str, names)) + "}"


class Output:
    """The folder that a job publishes its tables to. Defaults to a new folder in the shared workspace."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "output")

    def __getitem__(self, layout: Layout) -> Table:
        return Table(self.spark, self.folder, layout)

    def require(self, layout: Layout) -> Table:
        """Return a table, raising an error if no upstream stage has written it yet."""
        require(
            bool(self[layout].labels()),
            f"{self.folder} has no {layout.name} yet; run the earlier stages first",
        )
        return self[layout]

    def publish(
        self,
        contents: Mapping[Layout, DataFrame],
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> list[DataFrame]:
        """Write several tables in parallel using ``Table.write``."""
        writes = (
            partial(self[layout].write, df, label, replacing)
            for layout, df in contents.items()
        )
        return run_in_parallel(self.spark, *writes)
