"""Mine (anchor, positive, hard negative) triplets for training an embedding model.

The search is exact: every anchor is compared with all rows. Both sides are hash-partitioned by row number into blocks
of bounded size, so frequent labels or vectors cannot cause skew. Each task searches one block of rows for one block of
anchors (see ``segment_search``) and emits only the top-k hits per anchor and score band.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyloom.functions.arrow import Batches, list_sizes, map_cogroups, unnest
from keyloom.functions.common import is_finite
from keyloom.llm.segment_search import HIGHEST_SCORE, LOWEST_SCORE, search_bands
from keyloom.operators.groups import top_per_group
from keyloom.workspace import materialize_as_table

# Approximate maximum number of vector components in a block of anchors or rows.
BLOCK_COMPONENTS = 1 << 22

# Vectors are replicated to many tiles, so they are shuffled as the narrowest of these types that fits all components.
_INTEGER_TYPE_BITS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}

_BAND_FIELDS = [
    "anchor_row",
    "anchor_id",
    "positive_no",
    "positive_id",
    "positive_score",
]
_HITS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in [*_BAND_FIELDS, "score", "id"]]
)


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining. Vector components are quantized to ``floor(scale * x)``.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. The upper bound excludes
    likely false negatives: rows so similar to the anchor that they are probably mislabelled.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95

    def __post_init__(self) -> None:
        if not (self.scale > 0 and self.positives >= 1 and self.negatives >= 1):
            raise ValueError("scale, positives and negatives must be positive")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to 100")


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda value: is_finite(value.cast("double")).eqNullSafe(True)
    )
    valid_df = embeddings.filter(
        F.expr("vec_id IS NOT NULL AND label IS NOT NULL") & all_finite
    )
    return valid_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint").alias("id"),
        "label",
        F.transform(
            "embedding", lambda value: F.floor(value.cast("double") * scale)
        ).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _columns(
    batch: pa.RecordBatch, labels: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.zeros((len(batch), dimensions), np.int64)
    vectors[np.arange(dimensions) < list_sizes(batch["vector"])[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    return (
        batch["id"].to_numpy(),
        pc.index_in(batch["label"], labels).fill_null(-1).to_numpy(),
        vectors,
    )


class _TiledSearch:
    """Exact top-k search over materialized rows. Each tile pairs one anchor block with one row block."""

    def __init__(self, rows: DataFrame):
        size_exprs = "count(*)", "count_if(is_anchor)", "greatest(max(size(vector)), 1)"
        *sizes, max_val = rows.selectExpr(
            *size_exprs, "max(greatest(array_max(vector), ~array_min(vector)))"
        ).first()
        self._rows = rows.drop("is_anchor")
        self._dimensions = sizes[2]
        self._component = next(
            name
            for name, bits in _INTEGER_TYPE_BITS.items()
            if (max_val or 0).bit_length() <= bits
        )
        row_blocks, anchor_blocks = (
            max(1, math.ceil(count * sizes[2] / BLOCK_COMPONENTS))
            for count in sizes[:2]
        )
        min_row_blocks = math.ceil(
            2 * rows.sparkSession.sparkContext.defaultParallelism / anchor_blocks
        )
        self._blocks = {
            "anchor_block": anchor_blocks,
            "row_block": max(row_blocks, min_row_blocks),
        }

    def _tiled(self, side: DataFrame, block_col: str, other: str) -> DataFrame:
        downcast_df = side.withColumn(
            "vector", F.col("vector").cast(f"array<{self._component}>")
        )
        bucketed_df = downcast_df.withColumn(
            block_col, F.expr(f"pmod(xxhash64(row), {self._blocks[block_col]})")
        )
        tiled_df = bucketed_df.withColumn(
            other, F.expr(f"explode(sequence(0L, {self._blocks[other] - 1}))")
        )
        return tiled_df.repartition(math.prod(self._blocks.values()), *self._blocks)

    def search(self, anchors: DataFrame, same_label: bool, limit: int) -> DataFrame:
        """Return the top ``limit`` rows in each of the anchors' ``bands``, with ``score``, ``id`` and ``rank``."""
        dimensions = self._dimensions

        def search_tile(queries: pa.RecordBatch, rows: pa.RecordBatch) -> Batches:
            (bands, query_indices), labels = (
                unnest(queries["bands"]),
                queries["label"].unique(),
            )
            bounds = np.column_stack([bands.field("low"), bands.field("high")])
            query, corpus = (
                _columns(side, labels, dimensions) for side in (queries, rows)
            )
            band, scores, ids = search_bands(
                query, list_sizes(queries["bands"]), bounds, corpus, same_label, limit
            )
            anchor_cols = [
                queries[name].take(query_indices[band]) for name in ("row", "id")
            ]
            positive_cols = [bands.field(name).take(band) for name in _BAND_FIELDS[2:]]
            yield pa.record_batch(
                [*anchor_cols, *positive_cols, scores, ids], _HITS_SCHEMA.names
            )

        sides = self._tiled(anchors, "anchor_block", "row_block"), self._tiled(
            self._rows, "row_block", "anchor_block"
        )
        hits = map_cogroups(*sides, list(self._blocks), search_tile, _HITS_SCHEMA)
        return top_per_group(
            hits, ["anchor_row", "positive_no"], [F.desc("score"), "id"], limit, "rank"
        )


def _score_band_sql(
    number: object, positive_id: object, score: object, low: object, high: object
) -> str:
    fields = zip(
        [*_BAND_FIELDS[2:], "low", "high"], (number, positive_id, score, low, high)
    )
    return (
        f"struct({', '.join(f'bigint({value}) AS {name}' for name, value in fields)})"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine triplets from rows of ``vec_id``, ``embedding`` and ``label`` for the anchors selected by ``is_anchor``.

    A row's score is its quantized inner product with the anchor. Rows are ranked by descending score, with ties broken
    by ascending id. An anchor's positives are the top rows with the same label. For each positive, the negatives are
    the top rows with a different label in the score band defined by ``settings``. The band is empty if the positive
    scores below zero.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component, or with a non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are not deduplicated, but a row with the anchor's id is never its
    positive or negative. Other columns are ignored, and empty input produces empty output. Scores must fit in 63 bits.
    """
    rows = materialize_as_table(
        _quantize_embeddings(embeddings, is_anchor, settings.scale)
    )
    searcher = _TiledSearch(rows)
    anchors = rows.filter("is_anchor").drop("is_anchor")
    unbounded_bands = F.expr(
        f"array({_score_band_sql(0, 0, 0, LOWEST_SCORE, HIGHEST_SCORE)})"
    )
    positives = searcher.search(
        anchors.withColumn("bands", unbounded_bands), True, settings.positives
    )

    low, high = (
        f"score * ({percent} * 0.01BD)"
        for percent in (settings.min_percent, settings.max_percent)
    )
    band_sql = _score_band_sql("rank", "id", "score", f"ceil({low})", f"floor({high})")
    bands = positives.groupBy(F.col("anchor_row").alias("row")).agg(
        F.expr(f"collect_list({band_sql}) AS bands")
    )
    negatives = searcher.search(anchors.join(bands, "row"), False, settings.negatives)
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
