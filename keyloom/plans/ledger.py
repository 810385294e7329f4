"""Incrementally update n-gram totals as partial files are added, corrected or archived.

A delivery is the set of rows in a partial file that share a write timestamp, identified by a checksum. The ledger
records each delivery's sums. If a delivery disappears but its file remains, it was corrected and is retracted. If the
whole file is gone, it was archived and stays in the totals. An increment is committed once totals are written under
its label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators import metrics
from keyloom.operators.groups import join_skewed
from keyloom.sources import layouts
from keyloom.sources.inputs import SOURCE_COLUMNS, read_with_sources
from keyloom.sources.tables import Output
from keyloom.workspace import materialize_as_table

# Maximum number of time buckets in a scan's file filter. Buckets are widened to stay within this limit.
MAX_TIME_SPANS = 1000

_CORPUS = ["corpus_id"]
_NGRAM = ["corpus_id", "ngram_len", "ngram"]
_FILE = ["corpus_id", "file"]
_DELIVERY = ["corpus_id", "file", "delivery"]
_LEDGER_ENTRY_COLUMNS = [*_DELIVERY, "added_by"]


def _stored_at_filter(source_files: DataFrame) -> Column:
    """Build a ``stored_at`` predicate covering the given files, so Spark can prune the listing before opening files."""
    timestamps = materialize_as_table(
        source_files.selectExpr("unix_micros(stored_at) AS time").distinct()
    )
    for shift in range(0, 64, 7):
        buckets = (
            timestamps.select(F.shiftright("time", shift))
            .distinct()
            .take(MAX_TIME_SPANS + 1)
        )
        if len(buckets) <= MAX_TIME_SPANS:
            break
    in_list = ", ".join(str(bucket) for (bucket,) in buckets)
    return (
        F.expr(f"shiftright(unix_micros(stored_at), {shift}) IN ({in_list})")
        if buckets
        else F.lit(False)
    )


class PartialFiles:
    """Index of the ``deliveries`` in a data folder. File summaries are persisted, so indexing scans only new files."""

    def __init__(self, tables: Output, data_dir: str):
        inputs = (
            read_with_sources(tables.spark, data_dir, name)
            for name in ("freq_partials", "contrib_partials")
        )
        sources, partials = zip(*inputs)
        file_hash = F.xxhash64(F.isnull("freq"), "ngram_len", "file_name")
        self._lines = metrics.union_partials(*partials).withColumn("file", file_hash)
        listing = materialize_as_table(DataFrame.union(*sources))
        catalog = tables[layouts.PARTIAL_SOURCES]
        if not (
            new_files := materialize_as_table(
                listing.join(catalog.read(), SOURCE_COLUMNS, "left_anti")
            )
        ).isEmpty():
            aggregates = F.expr("count(*) AS lines"), F.expr(
                "sum(hash(ngram, freq, contrib)) AS checksum"
            )
            file_stats = (
                self._lines_of(new_files)
                .groupBy(*SOURCE_COLUMNS, *_FILE, "written_at")
                .agg(*aggregates)
            )
            catalog.write(new_files.join(file_stats, SOURCE_COLUMNS, "left"))
        self._contents = (
            catalog.read()
            .dropna(subset="file")
            .join(listing, SOURCE_COLUMNS, "left_semi")
        )
        delivery_id = F.expr(
            "xxhash64(written_at, sum(lines), sum(checksum)) AS delivery"
        )
        self.deliveries = materialize_as_table(
            self._contents.groupBy(*_FILE, "written_at").agg(delivery_id)
        )

    def _lines_of(self, source_files: DataFrame) -> DataFrame:
        """Prune files by ``stored_at``, then join to ``source_files`` on ``SOURCE_COLUMNS`` and other shared columns."""
        partials = self._lines.filter(_stored_at_filter(source_files))
        return join_skewed(
            partials,
            source_files,
            [name for name in source_files.columns if name in partials.columns],
        )

    def sums(self, deliveries: DataFrame) -> DataFrame:
        """Sum frequencies and contributions per n-gram for each of the given deliveries."""
        sources = self._contents.join(deliveries, [*_FILE, "written_at"]).select(
            *SOURCE_COLUMNS, *_DELIVERY, "written_at"
        )
        return metrics.sum_partials(
            self._lines_of(materialize_as_table(sources)), _DELIVERY
        )


def _diff_deliveries(deliveries: DataFrame, merged: DataFrame, label: str) -> DataFrame:
    """Return deliveries to add (``change`` 1) or retract (-1), with the increment that added each in ``added_by``."""
    added = deliveries.join(merged, _DELIVERY, "left_anti").withColumns(
        {"added_by": F.lit(label), "change": F.lit(1)}
    )
    corrected = merged.join(deliveries, _DELIVERY, "left_anti").join(
        deliveries, _FILE, "left_semi"
    )
    return materialize_as_table(
        added.unionByName(
            corrected.withColumn("change", F.lit(-1)), allowMissingColumns=True
        )
    )


def _active_deliveries(tables: Output, increments: list[str]) -> DataFrame:
    changes = (
        tables[layouts.MERGED_FILES].read().filter(F.col("increment").isin(increments))
    )
    return (
        changes.groupBy(*_LEDGER_ENTRY_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change > 0")
    )


def merge_increment(
    tables: Output, files: PartialFiles, deliveries: DataFrame, label: str
) -> None:
    """Reconcile the totals with the given deliveries, reading only the affected corpora.

    N-grams affected by a retraction are recomputed from the ledger, because subtracting would leave rounding errors.
    """
    totals = tables[layouts.MERGED_TOTALS]
    ledger = tables[layouts.MERGED_LEDGER]
    committed = totals.labels()
    changes = _diff_deliveries(deliveries, _active_deliveries(tables, committed), label)
    if committed and changes.isEmpty():
        return
    entries = files.sums(changes.filter("change > 0")).withColumn(
        "added_by", F.lit(label)
    )
    outputs = {
        layouts.MERGED_LEDGER: entries,
        layouts.MERGED_FILES: changes.withColumn("increment", F.lit(label)),
    }
    entries = tables.publish(outputs, label)[0].withColumn("anew", F.lit(False))
    stale_keys = None

    if not (retracted := changes.filter("change < 0")).isEmpty():
        history = ledger.read_matching(retracted.select(*_CORPUS))
        stale_keys = materialize_as_table(
            join_skewed(history, retracted, _LEDGER_ENTRY_COLUMNS, "left_semi")
            .select(*_NGRAM)
            .distinct()
        )
        active = join_skewed(
            history,
            _active_deliveries(tables, [*committed, label]),
            _LEDGER_ENTRY_COLUMNS,
            "left_semi",
        )
        remaining = active.join(stale_keys, _NGRAM, "left_semi").withColumn(
            "anew", F.lit(True)
        )
        entries = entries.join(stale_keys, _NGRAM, "left_anti").unionByName(remaining)

    existing = (
        totals.read_matching(changes.select(*_CORPUS)) if committed else totals.read()
    )
    existing = existing.selectExpr(
        *_NGRAM, "ngram_freq AS old_freq", "ngram_contrib AS old_contrib", "increment"
    )
    total_exprs = (
        f"if(anew, ngram_{metric}, coalesce(old_{metric} + ngram_{metric}, old_{metric}, ngram_{metric})) AS ngram_{metric}"
        for metric in ("freq", "contrib")
    )
    merged = metrics.sum_totals(entries, [*_CORPUS, "anew"]).join(
        existing, _NGRAM, "left"
    )
    merged = merged.selectExpr(
        *_NGRAM,
        *total_exprs,
        "if(increment IS NULL, 'inserted', 'updated') AS merge_action",
    )
    totals.write(merged.withColumn("increment", F.lit(label)), label, stale_keys)
