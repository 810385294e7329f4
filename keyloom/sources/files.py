"""I/O for folders of raw files and gzipped JSON Lines, the formats used to exchange data with other systems."""

from __future__ import annotations

import uuid
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom import filesystem
from keyloom.functions import arrow
from keyloom.sources.stores import ListingEntry, open_store
from keyloom.workspace import materialize_as_table

# Maximum files per listing page, and default maximum files per streaming micro-batch.
PAGE_FILES = 10_000
MAX_BATCH_FILES = 10_000_000

# Target bytes per read task, including a fixed cost for opening each file.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 16 << 20

_LISTING_SCHEMA = "file_path string, size bigint, modified bigint"

# Spark's file stream source skips files more than maxFileAge (one week by default) older than its newest file.
_UNLIMITED_FILE_AGE = "365000d"

# Matches tags that are valid folder names on any file system.
_SAFE_TAG_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,199}\z"


def list_files(spark: SparkSession, uri: str, prefix: str = "") -> DataFrame:
    """List the relative ``file_path``, ``size`` and ``modified`` time of files under ``uri`` that match ``prefix``.

    Spark's built-in listing skips names starting with a dot or an underscore and collects the result on the driver.
    Here, tasks list files page by page, and the remaining work is redistributed by key range.
    """

    def list_key_ranges(batch: pa.RecordBatch) -> arrow.Batches:
        store = open_store(uri)
        entries = (
            entry
            for row in batch.to_pylist()
            for entry in store.list_share(ListingEntry(**row), prefix)
        )
        while page := list(islice(entries, PAGE_FILES)):
            yield pa.record_batch(list(zip(*page)), to_arrow_schema(schema))

    schema = StructType.fromDDL(f"{_LISTING_SCHEMA}, until string")
    parallelism = spark.sparkContext.defaultParallelism
    listing = key_ranges = spark.sql(
        "SELECT '' file_path, bigint(null) size, bigint(null) modified, string(null) until"
    )
    while True:
        listing = listing.union(
            new_entries := materialize_as_table(
                arrow.map_batches(key_ranges, list_key_ranges, schema)
            )
        )
        if not (num_pending := new_entries.where("size IS NULL").count()):
            return listing.dropna(subset="size").drop("until")
        key_ranges = new_entries.where("size IS NULL").repartitionByRange(
            min(num_pending, 4 * parallelism), "file_path"
        )


def _read_listed_files(listing: DataFrame, uri: str, num_partitions: int) -> DataFrame:
    """Read the contents of the listed files, skipping any that were deleted after the listing."""

    def read_files(batch: pa.RecordBatch) -> arrow.Batches:
        store = open_store(uri)
        for chunk in arrow.split_by_weight(
            batch, batch["size"].to_numpy(), _BATCH_BYTES
        ):
            contents = pa.array(
                map(store.read, arrow.to_strings(chunk["file_path"])), pa.binary()
            )
            yield chunk.append_column("file_bytes", contents).drop_null()

    schema = StructType.fromDDL(f"{_LISTING_SCHEMA}, file_bytes binary")
    files = arrow.map_batches(
        listing.repartition(num_partitions, "file_path"), read_files, schema
    )
    return files.selectExpr(
        "file_path", "file_bytes", "timestamp_micros(modified) AS modified_at"
    )


def is_readable_by_executors(uri: str) -> bool:
    try:
        open_store(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def read_whole_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Read files under ``folder`` that match ``prefix`` into ``file_path``, ``file_bytes`` and ``modified_at``."""
    uri = filesystem.qualify_path(spark, folder)
    if not is_readable_by_executors(uri):
        return _normalize_file_scan(_complete_scan(spark, folder), folder, prefix)
    listing = list_files(spark, uri, prefix)
    num_partitions = listing.selectExpr(
        f"nvl(sum(size + {_OPEN_COST_BYTES}), 0) div {_TASK_BYTES}"
    ).first()[0]
    return _read_listed_files(
        listing, uri, max(spark.sparkContext.defaultParallelism, num_partitions)
    )


def stream_whole_files(
    spark: SparkSession,
    folder: str,
    journal: str,
    prefix: str = "",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the same rows as ``read_whole_files``, once per file version and at most ``max_files`` per micro-batch.

    Each call lists the folder and appends new or changed entries to ``journal`` as pages. The stream reads these pages,
    so its checkpoint records progress through the listing, and the driver tracks pages rather than individual files.

    Stores that only the JVM can open fall back to Spark's file source, which reads only the first version of each file.
    """
    uri = filesystem.qualify_path(spark, folder)
    page_glob = f"{journal}/*"
    batch_size = max_files or MAX_BATCH_FILES
    if not is_readable_by_executors(uri):
        options = {
            "recursiveFileLookup": "true",
            "maxFilesPerTrigger": batch_size,
            "maxFileAge": _UNLIMITED_FILE_AGE,
        }
        scan = spark.readStream.load(
            folder, "binaryFile", _complete_scan(spark, folder).schema, **options
        )
        return _normalize_file_scan(scan, folder, prefix)
    new_files = list_files(spark, uri, prefix)
    if filesystem.glob(spark, page_glob):
        new_files = materialize_as_table(
            new_files.join(
                spark.read.schema(_LISTING_SCHEMA).parquet(page_glob),
                new_files.columns,
                "left_anti",
            )
        )
    page_size = min(PAGE_FILES, batch_size)
    if not new_files.isEmpty():
        new_files.hint("rebalance").write.option(
            "maxRecordsPerFile", page_size
        ).parquet(f"{journal}/{uuid.uuid4().hex}")
    listing = (
        spark.readStream.schema(_LISTING_SCHEMA)
        .option("maxFilesPerTrigger", batch_size // page_size)
        .parquet(page_glob)
    )
    return _read_listed_files(listing, uri, spark.sparkContext.defaultParallelism)


def _complete_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a JVM-only store with Spark's ``binaryFile`` source. Raise ``OSError`` if the scan skips any files."""
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    if num_skipped := filesystem.count_files(spark, folder) - scan.count():
        raise OSError(
            f"{num_skipped} files in {folder} are empty or have hidden names, and only Spark can open that store"
        )
    return scan


def _normalize_file_scan(scan: DataFrame, folder: str, prefix: str) -> DataFrame:
    root = filesystem.absolute_path(scan.sparkSession, folder).rstrip("/") + "/"
    encoded_path = F.replace(
        F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    relative_path = F.substr(F.url_decode(encoded_path), F.lit(len(root) + 1)).alias(
        "file_path"
    )
    files = scan.select(
        relative_path,
        F.expr("content AS file_bytes"),
        F.expr("modificationTime AS modified_at"),
    )
    return files.where(F.col("file_path").startswith(prefix))


def read_tag_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read keyphrase files partitioned as ``tag=TAG/FILE.gz``."""
    schema = (
        "keyphrase string, score double, run_epoch bigint, full_tag string, tag string"
    )
    records = decode_partition_tags(
        spark.read.schema(schema).json(folder).select("*", "_metadata.file_name")
    )
    return records.select("tag", "file_name", "keyphrase", "score", "run_epoch")


def encode_partition_tags(keyphrases: DataFrame) -> DataFrame:
    """Replace tags that are unsafe as folder names with their hash, preserving the original in ``full_tag``."""
    full_tag = F.when(~F.col("tag").rlike(_SAFE_TAG_PATTERN), F.col("tag"))
    return keyphrases.withColumns(
        {"tag": F.coalesce(F.sha2(full_tag, 256), "tag"), "full_tag": full_tag}
    )


def decode_partition_tags(records: DataFrame) -> DataFrame:
    return records.withColumn("tag", F.coalesce("full_tag", "tag")).drop("full_tag")


def write_tag_folders(keyphrases: DataFrame, folder: str) -> None:
    """Append a run to a plain ``tag=TAG/FILE.gz`` layout. This creates a folder per tag, so use it only for exports."""
    records = encode_partition_tags(
        keyphrases.select("tag", "keyphrase", "score", "run_epoch")
    ).hint("rebalance", "tag")
    records.write.partitionBy("tag").json(folder, mode="append", compression="gzip")


def read_partitioned_partials(
    spark: SparkSession, folder: str, value: str, kind: str
) -> DataFrame:
    """Read partial sums partitioned as ``corpus_id=ID/ngram_len=N/FILE.gz``; the ID may be a JSON field instead."""
    records = spark.read.schema(
        f"ngram string, {value} {kind}, corpus_id string, ngram_len int"
    ).json(folder)
    written_at = F.expr("_metadata.file_modification_time AS written_at")
    return records.select(
        "corpus_id", "_metadata.file_name", "ngram_len", "ngram", value, written_at
    )
