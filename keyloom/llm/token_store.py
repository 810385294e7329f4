"""Storage for a corpus as one compressed stream of token ids, in ascending ``doc_id`` order or a custom order.

A store is a directory of three Parquet tables, so that Spark's commit protocol covers every file:

- ``frequencies``: the rANS frequency table shared by all blocks, computed over the whole corpus;
- ``blocks``: one file per shard. Each row is an independent rANS frame of whole documents, with their ids and lengths;
- ``shards``: the token count per shard. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.arrow import Batches, map_batches, nest
from keyloom.llm.batches import (
    map_texts,
    sizes_to_offsets,
    sum_counters,
    repartition_small_input,
)
from keyloom.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from keyloom.llm.tokenizing import DocumentEncoder, pack, unpack_token_ids
from keyloom.workspace import materialize_as_table

BLOCK_TOKENS = 1 << 21

_BLOCKS_SCHEMA = "shard int, offset bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_FREQUENCIES_SCHEMA = "token_id bigint, frequency bigint"
_SHARDS_SCHEMA = "shard int, tokens bigint"

# Frames are already compressed, and small row groups allow a shard to be read in parallel.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _split_into_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield blocks of consecutive whole documents, ending each block once its packed ids reach ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            num_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, batch.num_rows
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)


def _read_store_table(
    spark: SparkSession, store_path: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{store_path}/{table_name}")


def _read_shard_sizes(spark: SparkSession, store_path: str) -> DataFrame:
    return (
        _read_store_table(spark, store_path, "blocks", _BLOCKS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("tokens").alias("tokens"))
    )


def write_token_store(
    documents: DataFrame,
    store_path: str,
    tokenizer_path: str | Path,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Tokenize each row's ``text``, append ``end_id``, and write the token ids to a new store.

    Rows are sorted by the ``order_by`` columns, such as ``MIX_ORDER`` for mixed passages, and then by ``doc_id``.
    Each shard holds about ``shard_tokens`` ids, by default as many as fit in ``spark.sql.files.maxPartitionBytes``.

    A null or empty text is stored as just ``end_id``. A text longer than a block extends that block. Duplicate rows
    and ids are all stored, adjacent and ordered by a hash of their tokens; null ids sort last. Other columns are
    ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(tokenizer_path, end_id)
    id_type = encoder.id_type
    vocab_size = encoder.id_count
    ids = map_texts(spark, "text", encoder, "binary").alias("ids")
    order_cols = {f"place_{i}": F.col(name) for i, name in enumerate(order_by)}
    columns = (
        F.col("doc_id").cast("bigint"),
        ids,
        *(column.alias(name) for name, column in order_cols.items()),
    )
    encoded = repartition_small_input(documents).select(*columns)
    # A unique row id lets range partitioning split identical rows across shards.
    with_row_ids = encoded.withColumns(
        {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    # Token ids rarely repeat in long runs, so only a codec with entropy coding compresses them.
    staged = materialize_as_table(with_row_ids, compression="zstd")

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        blocks = _split_into_blocks([batch], BLOCK_TOKENS)
        return sum(
            np.bincount(
                unpack_token_ids(block["ids"], id_type)[0], minlength=vocab_size
            )
            for block in blocks
        )

    table = FrequencyTable.from_counts(
        sum_counters(staged.select("ids"), count_ids, vocab_size)
    )
    total_tokens = (
        staged.agg(F.sum(F.length("ids"))).first()[0] or 0
    ) // id_type.itemsize

    def encode_shard(batches: Batches) -> Batches:
        offset = 0
        for block in _split_into_blocks(batches, block_tokens * id_type.itemsize):
            token_ids, lengths = unpack_token_ids(block["ids"], id_type)
            location = {
                "shard": block["shard"][:1],
                "offset": [offset],
                "tokens": [len(token_ids)],
            }
            doc_index = {
                "doc_ids": nest(block["doc_id"], [len(block)]),
                "lengths": nest(lengths, [len(block)]),
            }
            yield pa.record_batch(
                {**location, **doc_index, "frame": [encode_block(token_ids, table)]}
            )
            offset += len(token_ids)

    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    shard_tokens = shard_tokens or math.ceil(max_partition_bytes / id_type.itemsize)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_tokens / block_tokens)
    )
    sort_keys = [*order_cols, F.col("doc_id").asc_nulls_last(), "content", "row"]
    shards = staged.repartitionByRange(
        max(1, min_partitions, math.ceil(total_tokens / shard_tokens)), *sort_keys
    )
    ordered = shards.sortWithinPartitions(*sort_keys).select(
        F.spark_partition_id().alias("shard"), "doc_id", "ids"
    )
    frequencies = pa.table(
        {
            "token_id": np.arange(vocab_size),
            "frequency": table.frequencies.astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(
        f"{store_path}/frequencies"
    )
    ordered.mapInArrow(encode_shard, _BLOCKS_SCHEMA).write.options(
        **_BLOCK_FILE_OPTIONS
    ).parquet(f"{store_path}/blocks")
    _read_shard_sizes(spark, store_path).repartition(1).write.parquet(
        f"{store_path}/shards"
    )


def read_token_store(
    spark: SparkSession, store_path: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids`` for every stored document.

    ``ids`` is an array, or a binary value of little-endian uint32s if ``packed`` is set. Blocks are decoded in the
    tasks that read them, without a shuffle. A missing or corrupt block raises ``CorruptDataError``.
    """
    # Small enough to collect: one row per token id, and one row per task that wrote a shard.
    frequencies = (
        _read_store_table(spark, store_path, "frequencies", _FREQUENCIES_SCHEMA)
        .toArrow()
        .sort_by("token_id")
    )
    shards = (
        _read_store_table(spark, store_path, "shards", _SHARDS_SCHEMA)
        .toArrow()
        .sort_by("shard")
    )
    if (
        shards.columns
        != _read_shard_sizes(spark, store_path).toArrow().sort_by("shard").columns
    ):
        raise CorruptDataError(
            f"the blocks in {store_path} aren't the ones that were written"
        )
    offsets = dict(
        zip(
            shards["shard"].to_pylist(),
            sizes_to_offsets(shards["tokens"].to_numpy()).tolist(),
        )
    )
    broadcast_metadata = spark.sparkContext.broadcast(
        (FrequencyTable(frequencies["frequency"].to_numpy()), offsets)
    )

    def decode_batch(batch: pa.RecordBatch) -> Batches:
        table, shard_offsets = broadcast_metadata.value
        for block in batch.to_struct_array():
            ids = decode_block(block["frame"].as_py(), table)
            lengths = block["lengths"].values.to_numpy()
            if lengths.sum() != len(ids):
                raise CorruptDataError(
                    "a block doesn't hold the documents that it lists"
                )
            doc_offsets = (
                shard_offsets[block["shard"].as_py()]
                + block["offset"].as_py()
                + sizes_to_offsets(lengths)[:-1]
            )
            doc_tokens = (
                pack(ids, lengths) if packed else nest(ids.view("<i4"), lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": doc_offsets,
                    "ids": doc_tokens,
                }
            )

    schema = StructType.fromDDL(
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return map_batches(
        _read_store_table(spark, store_path, "blocks", _BLOCKS_SCHEMA),
        decode_batch,
        schema,
    )
