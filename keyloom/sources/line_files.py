"""I/O for large numbers of small gzipped line files, written directly by tasks and located through an index.

Spark's built-in writer moves every folder into place on the driver, and its reader lists them all on the driver before
each scan. With high-cardinality partitioning, that overhead far exceeds the cost of processing the data itself.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyloom.functions import arrow
from keyloom.operators.groups import repartition_for_compute
from keyloom.session import ship_package
from keyloom.sources.stores import open_store

_INDEX_SCHEMA = "file_path string, size bigint"

# Lines per compressed chunk, and approximate bytes of text per output batch.
_LINES_PER_CHUNK = 10_000
_BATCH_BYTES = 4 << 20


def write_lines(lines: DataFrame, uri: str, index_path: str) -> None:
    """Write each ``line`` to its ``file_path`` under ``uri``, and record the files in a Parquet index at ``index_path``.

    Each file's lines must be contiguous within a single partition. A retried task rewrites the same files.
    """

    def write_partition(batches: arrow.Batches) -> arrow.Batches:
        store = open_store(uri)

        def write_file(
            path: str, file_rows: Iterator[tuple[str, str]]
        ) -> tuple[str, int]:
            chunks = iter(
                lambda: "".join(
                    f"{line}\n" for _, line in islice(file_rows, _LINES_PER_CHUNK)
                ),
                "",
            )
            return path, store.write(
                path, (gzip.compress(chunk.encode(), 6, mtime=0) for chunk in chunks)
            )

        rows = (
            row
            for batch in batches
            for row in zip(*map(arrow.to_strings, batch.columns))
        )
        index_entries = (write_file(*group) for group in groupby(rows, itemgetter(0)))
        while page := list(islice(index_entries, _LINES_PER_CHUNK)):
            yield pa.record_batch(list(map(list, zip(*page))), ["file_path", "size"])

    ship_package(lines.sparkSession)
    lines.select("file_path", "line").mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(index_path)


def read_lines(spark: SparkSession, uri: str, index_paths: list[str]) -> DataFrame:
    """Read all files listed in the given indexes into ``file_path`` and ``line`` rows. Fails if a file is missing."""

    def to_record_batch(paths: list[str], chunks: list[list[bytes]]) -> pa.RecordBatch:
        lines, parent_indices = arrow.unnest(pa.array(chunks, pa.list_(pa.string())))
        return pa.record_batch(
            {"file_path": pa.array(paths).take(parent_indices), "line": lines}
        )

    def read_files(batch: pa.RecordBatch) -> arrow.Batches:
        store = open_store(uri)
        paths = []
        chunks = []
        buffered_bytes = 0
        for path in arrow.to_strings(batch["file_path"]):
            if (content := store.read(path)) is None:
                raise FileNotFoundError(f"{uri}/{path}")
            with gzip.open(io.BytesIO(content)) as stream:
                while chunk := stream.readlines(_BATCH_BYTES):
                    paths.append(path)
                    chunks.append(chunk)
                    if (
                        buffered_bytes := buffered_bytes + sum(map(len, chunk))
                    ) >= _BATCH_BYTES:
                        yield to_record_batch(paths, chunks)
                        paths, chunks, buffered_bytes = [], [], 0
        if paths:
            yield to_record_batch(paths, chunks)

    listing = repartition_for_compute(
        spark.read.schema(_INDEX_SCHEMA).parquet(*index_paths), ["file_path"]
    )
    return arrow.map_batches(
        listing, read_files, StructType.fromDDL("file_path string, line string")
    )
