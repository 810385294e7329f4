"""Mix sources to target weights by apportioning fixed-size blocks of words.

Each source's documents are concatenated in seeded order into a circular sequence (ring) that is split into blocks. The
Sainte-Laguë method allocates the blocks of the mix one at a time to the source with the highest quotient. Sharding that
allocation gives every shard integer quotas close to the targets without accumulating rounding errors. Each source reads
consecutive blocks from a seeded start offset, so no word is repeated until all have been sampled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.arrow import Batches, map_batches, extend_schema
from keyloom.llm.batches import (
    expand_ranges,
    map_texts,
    sizes_to_offsets,
    repartition_small_input,
)
from keyloom.llm.decisions import join_selected_documents, row_key
from keyloom.llm.words import WORD_PATTERN, count_words
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

# Weights are driver-side configuration, so one row per source is collected and broadcast. This limit bounds both.
MAX_SOURCES = 1_000_000

# A mapping of source to weight (missing sources default to 0), or a function from the sorted source list to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Sort keys that define the training order of mixed passages.
MIX_ORDER = ("shard", "draw")


@dataclass(frozen=True)
class MixSettings:
    """Word budget, block and shard sizes, and random seed for a mix."""

    # Mix size as a multiple of the corpus word count, and per-source cap as a multiple of that source's word count.
    total_epochs: float = 1.0
    max_epochs: float = 2.0
    # Block size is also capped at 1% of the smallest target, to limit rounding error for small sources.
    max_block_words: int = 2048
    shard_words: int = 1 << 24
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.total_epochs, self.max_epochs) < 0
            or not 0 < self.max_block_words <= self.shard_words
        ):
            raise ValueError(
                "epochs must not be negative, and a shard must hold a block of at least one word"
            )


def capped_targets(weights: np.ndarray, caps: np.ndarray, budget: float) -> np.ndarray:
    """Allocate the budget by weight, redistributing any excess among uncapped sources until no cap is exceeded."""
    targets = np.zeros(len(weights))
    is_uncapped = weights > 0
    while is_uncapped.any():
        targets[is_uncapped] = (
            (budget - targets[~is_uncapped].sum())
            * weights[is_uncapped]
            / weights[is_uncapped].sum()
        )
        if not (exceeds_cap := is_uncapped & (targets > caps)).any():
            break
        targets[exceeds_cap], is_uncapped = (
            caps[exceeds_cap],
            is_uncapped & ~exceeds_cap,
        )
    return targets


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate each seat to the party below its cap with the highest ``votes / (2 * allocated + 1)``.

    Ties go to the lowest index.
    """
    caps = np.where(votes > 0, caps, 0)
    if seats >= caps.sum():
        return caps

    def allocate_seats(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    # Bisect to within one or two seats per party, then allocate the remaining seats by quotient.
    low = 0.25 / votes.max()
    high = (seats + 1) / votes[votes > 0].min()
    while (allocate_seats(high) - allocate_seats(low)).max() > 1:
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high) if allocate_seats(middle).sum() <= seats else (low, middle)
        )
    allocated = np.maximum(allocate_seats(low) - 1, 0)
    candidate_counts = np.minimum(allocate_seats(high) + 1, caps) - allocated
    parties = np.repeat(np.arange(len(votes)), candidate_counts)
    quotient_order = np.argsort(
        -votes[parties] / (2 * expand_ranges(allocated, candidate_counts) + 1),
        kind="stable",
    )
    return allocated + np.bincount(
        parties[quotient_order[: seats - allocated.sum()]], minlength=len(votes)
    )


class Apportionment:
    """Per-source word targets and per-shard block quotas, computed from source sizes and weights."""

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, settings: MixSettings):
        if len(weights) != len(sizes) or not np.all(
            np.isfinite(weights) & (weights >= 0)
        ):
            raise ValueError("every source needs a finite weight that isn't negative")
        self.targets = capped_targets(
            weights, settings.max_epochs * sizes, settings.total_epochs * sizes.sum()
        )
        min_target = self.targets[self.targets > 0].min(initial=math.inf)
        self.block_words = int(np.clip(min_target / 100, 1, settings.max_block_words))
        self.blocks = round(self.targets.sum() / self.block_words)
        self.shard_blocks = settings.shard_words // self.block_words
        self.shards = math.ceil(self.blocks / self.shard_blocks)
        self.max_words = np.floor(settings.max_epochs * sizes).astype(np.int64)
        first_blocks = np.random.default_rng(settings.seed).integers(
            np.maximum(sizes // self.block_words, 1)
        )
        self.first_words = first_blocks * self.block_words

    def blocks_before(self, shard: int) -> np.ndarray:
        """Return each source's cumulative block count over the preceding shards."""
        num_blocks = min(shard * self.shard_blocks, self.blocks)
        return sainte_lague(
            self.targets, num_blocks, -(-self.max_words // self.block_words)
        )

    def ring_places(self, shard: int) -> np.ndarray:
        """Return the shard's start offset in each source's ring. Only a final block that hits the cap is truncated."""
        return self.first_words + np.minimum(
            self.blocks_before(shard) * self.block_words, self.max_words
        )

    def quotas(self, shards: pa.RecordBatch) -> Batches:
        """Yield the ring offset range that fills each source's quota, for each shard in the batch."""
        get_ring_offsets = lru_cache(maxsize=1)(self.ring_places)
        for shard in shards["id"].to_pylist():
            starts = get_ring_offsets(shard)
            ends = get_ring_offsets(shard + 1)
            active_sources = np.flatnonzero(ends > starts)
            bounds = {
                "quota_start": starts[active_sources],
                "quota_end": ends[active_sources],
            }
            yield pa.record_batch(
                {
                    "shard": np.full(len(active_sources), shard),
                    "source_no": active_sources,
                    **bounds,
                }
            )


def _apportion(
    sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> tuple[DataFrame, Apportionment]:
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix weighs at most {MAX_SOURCES} sources; group them first"
        )
    totals = totals.sort_by("source")
    names = totals["source"].to_pylist()
    sizes = totals["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    plan = Apportionment(sizes, np.array(source_weights, np.float64), settings)
    ring_ends = plan.ring_places(plan.shards)
    source_columns = {
        "source": totals["source"],
        "source_no": np.arange(len(sizes)),
        "source_size": sizes,
        "source_start": sizes_to_offsets(sizes)[:-1],
        "target": plan.targets,
        "ring_start": plan.first_words,
        "ring_end": ring_ends,
        "cell_words": np.maximum(
            (ring_ends - plan.first_words) // max(plan.shards, 1), plan.block_words
        ),
    }
    return (
        F.broadcast(sizes_df.sparkSession.createDataFrame(pa.table(source_columns))),
        plan,
    )


def _with_start_offsets(df: DataFrame, sort_cols: list) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size``. Range partitions are summed in parallel."""

    def add_partition_offsets(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            starts = total + sizes_to_offsets(batch["size"].to_numpy())
            total = starts[-1]
            yield batch.append_column("start", pa.array(starts[:-1]))

    sorted_df = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("range", F.spark_partition_id())
    )
    local_offsets_df = materialize_as_table(
        sorted_df.mapInArrow(
            add_partition_offsets,
            extend_schema(sorted_df, sorted_df.columns, "start bigint"),
        )
    )
    # Only one row per partition is collected to the driver.
    totals = (
        local_offsets_df.groupBy("range")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("range")
    )
    base_offsets = pa.table(
        {
            "range": totals["range"],
            "shift": sizes_to_offsets(totals["size"].to_numpy())[:-1],
        }
    )
    joined_df = local_offsets_df.join(
        F.broadcast(df.sparkSession.createDataFrame(base_offsets)), "range"
    )
    return joined_df.withColumn("start", F.expr("start + shift")).drop("range", "shift")


def _compute_spans(
    offsets_df: DataFrame, sources_df: DataFrame, plan: Apportionment
) -> DataFrame:
    """Return ``row_no`` and ``spans`` for documents that overlap the selected blocks.

    Documents and quotas are both intervals on a ring. Binning them by ``cell`` turns the range join into an equi-join.
    """
    spark = offsets_df.sparkSession
    schema = StructType.fromDDL(
        "shard bigint, source_no bigint, quota_start bigint, quota_end bigint"
    )
    shards_df = spark.range(
        0,
        plan.shards,
        1,
        max(1, min(plan.shards, spark.sparkContext.defaultParallelism)),
    )
    quotas_df = map_batches(shards_df, plan.quotas, schema).join(
        sources_df.select("source_no", "cell_words"), "source_no"
    )
    quota_bins = F.expr(
        "explode(sequence(quota_start div cell_words, (quota_end - 1) div cell_words))"
    )
    quotas_df = materialize_as_table(
        quotas_df.withColumn("cell", quota_bins).drop("cell_words")
    )

    intervals_df = offsets_df.filter("size > 0 AND start < ring_end")
    intervals_df = intervals_df.withColumn(
        "start", F.expr("explode(sequence(start, ring_end - 1, source_size))")
    )
    intervals_df = intervals_df.selectExpr(
        "*",
        "greatest(start, ring_start) AS low",
        "least(start + size, ring_end) AS high",
    )
    document_bins = (
        "explode(sequence(low div cell_words, (high - 1) div cell_words)) AS cell"
    )
    intervals_df = intervals_df.filter("low < high").selectExpr(
        "row_no", "source_no", "start", "low", "high", "cell_words", document_bins
    )

    joined_df = join_skewed(intervals_df, quotas_df, ["source_no", "cell"])
    joined_df = joined_df.withColumns(
        {"low": F.greatest("low", "quota_start"), "high": F.least("high", "quota_end")}
    )
    span = F.expr("struct(shard, low - start AS first_word, high - low AS n_words)")
    overlaps_df = joined_df.filter("low < high AND low div cell_words = cell")
    return overlaps_df.groupBy("row_no").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _mix(documents: DataFrame, weights: Weights, settings: MixSettings) -> DataFrame:
    word_count = map_texts(documents.sparkSession, "text", count_words, "bigint").alias(
        "size"
    )
    sizes_df = repartition_small_input(documents).select(
        row_key(documents), F.col("source").cast("string"), word_count
    )
    sizes_df = materialize_as_table(
        sizes_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    sources_df, plan = _apportion(sizes_df, weights, settings)
    joined_df = sizes_df.join(
        sources_df, sizes_df["source"].eqNullSafe(sources_df["source"])
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "key.doc_id").alias("draw")
    keyed_df = joined_df.select("source_no", sort_key, "size", "key", "row_no")
    offsets_df = _with_start_offsets(keyed_df, keyed_df.columns).join(
        sources_df, "source_no"
    )
    offsets_df = offsets_df.withColumn("start", F.expr("start - source_start"))
    mix_df = offsets_df.join(
        _compute_spans(offsets_df, sources_df, plan), "row_no", "left"
    )
    mix_df = mix_df.withColumn("spans", F.coalesce("spans", F.array()))
    return mix_df.withColumn(
        "taken", F.expr("aggregate(spans, 0L, (total, span) -> total + span.n_words)")
    )


def plan_mix(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the word spans to sample from each row. Requires ``doc_id``, ``source`` and ``text`` columns.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's word target), ``taken``
    (sampled words, including repeats), ``source`` and ``spans`` (``shard``, zero-based ``first_word``, ``n_words``).
    Each source's sampled word count is within about one block of its target. The result is deterministic for a given
    input and seed, regardless of row order.

    Null, empty or blank text has size 0 and is never sampled; long text may span blocks and shards. Null is treated as
    its own source and sorts last. Quotient ties go to the earlier source. Duplicate rows and rows with null ids are
    each counted and returned. Other columns are dropped, and empty input produces empty output.
    """
    mix_df = _mix(documents, weights, settings)
    return mix_df.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def mix_documents(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return whole rows, replicated according to ``plan_mix``. All columns are preserved regardless of name.

    For the two documents at the boundaries of a source's selection, fractional copy counts are rounded half up.
    """
    mix_df = _mix(documents, weights, settings).filter("size > 0")
    copies = F.sum(F.expr("(2 * taken + size) div (2 * size)")).alias("copies")
    selected_df = (
        mix_df.groupBy("key")
        .agg(F.count("*").alias("occurrences"), copies)
        .filter("copies > 0")
    )
    # Explode in two stages to keep the arrays small for heavily replicated rows.
    chunks_df = join_selected_documents(documents, selected_df).selectExpr(
        "*", "explode(sequence(1L, copies, 1000L)) AS first"
    )
    return chunks_df.selectExpr(
        "row", "explode(sequence(first, least(first + 999, copies)))"
    ).select("row.*")


def mix_passages(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the word-level mix: ``shard``, ``doc_id``, ``source`` and ``text`` for each span from ``plan_mix``.

    ``draw`` is a seeded sort key within the shard, so ``MIX_ORDER`` interleaves sources and spreads out repeats.
    """
    mix_df = materialize_as_table(
        _mix(documents, weights, settings).select("key", "spans")
    )
    count_exprs = F.count("*").alias("occurrences"), F.sum(F.size("spans")).alias(
        "passages"
    )
    selected_df = join_selected_documents(
        documents, mix_df.groupBy("key").agg(*count_exprs).filter("passages > 0")
    )
    spans_df = mix_df.select(
        "key", F.posexplode("spans").alias("span_no", "span")
    ).select("key", "span_no", "span.*")
    spans_df = join_skewed(spans_df, selected_df, ["key"])
    words = F.regexp_extract_all("row.text", F.lit(WORD_PATTERN + r"\s*"), 0)
    text = F.array_join(
        F.slice(words, F.expr("int(first_word) + 1"), F.expr("int(n_words)")), ""
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "key", "span_no").alias("draw")
    return spans_df.select(
        "shard", sort_key, "row.doc_id", "row.source", text.alias("text")
    )
