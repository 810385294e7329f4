"""Jobs that process the keyphrase files written by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.groups import join_skewed, rank_within
from keyloom.operators.pairing import rank_keyphrases
from keyloom.operators.substrings import drop_contained
from keyloom.plans.counting import DEFAULT_CUTOFF
from keyloom.sources import layouts
from keyloom.sources.inputs import read_table
from keyloom.sources.labels import read_valid_keyphrases
from keyloom.sources.tables import Output, Table
from keyloom.workspace import materialize

__all__ = [
    "compare_keyphrase_runs",
    "drop_contained_phrases",
    "read_keyphrases",
    "upsert_latest_keyphrases",
]

_RUN_KEYS = ["tag", "file_name"]


def read_keyphrases(
    spark: SparkSession, data_dir: str, tag: str | None = None
) -> DataFrame:
    """Combine each tag's runs into a single list ranked by score, optionally filtering to one ``tag``."""
    keyphrases = read_valid_keyphrases(spark, data_dir)
    return rank_keyphrases(
        keyphrases if tag is None else keyphrases.filter(F.col("tag") == tag), ["tag"]
    )


def drop_contained_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop keyphrases that are contained in a higher-ranked keyphrase from the same run."""
    return drop_contained(read_valid_keyphrases(spark, data_dir), _RUN_KEYS)


def compare_keyphrase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phrases kept, added and dropped in each run relative to the tag's previous run."""
    records = read_table(spark, data_dir, "stored_keyphrases").filter(
        "keyphrase IS NOT NULL"
    )
    phrases = materialize(
        records.groupBy(*_RUN_KEYS, "keyphrase").agg(
            F.max("run_epoch").alias("run_epoch")
        )
    )
    runs = phrases.groupBy(*_RUN_KEYS).agg(
        F.max("run_epoch").alias("run_epoch"), F.count("*").alias("size")
    )
    runs = rank_within(runs, ["tag"], ["run_epoch", "file_name"], "run_no")
    previous_runs = runs.selectExpr(
        "tag",
        "run_no + 1 AS run_no",
        "file_name AS previous_file",
        "size AS previous_size",
    )
    run_pairs = materialize(runs.join(previous_runs, ["tag", "run_no"]))

    current = join_skewed(
        phrases, run_pairs.select(*_RUN_KEYS, "previous_file"), _RUN_KEYS
    )
    previous = phrases.selectExpr("tag", "file_name AS previous_file", "keyphrase")
    overlap_counts = (
        current.join(previous, previous.columns, "left_semi")
        .groupBy(*_RUN_KEYS)
        .agg(F.count("*").alias("kept"))
    )
    pair_stats = run_pairs.join(overlap_counts, _RUN_KEYS, "left").fillna(0, "kept")
    return pair_stats.selectExpr(
        *_RUN_KEYS,
        "previous_file",
        "kept",
        "size - kept AS added",
        "previous_size - kept AS dropped",
        "kept / (size + previous_size - kept) AS overlap",
    )


def _upsert_latest_runs(table: Table, keyphrases: DataFrame) -> None:
    """Upsert each tag's latest run across the table and ``keyphrases``, rewriting only the tags that changed."""
    run_keys = ["tag", "run_epoch", "file_name"]
    existing = table.read()
    keyphrases = keyphrases.unionByName(existing)
    latest_runs = (
        keyphrases.groupBy("tag")
        .agg(F.expr("max(struct(run_epoch, file_name)) AS run"))
        .select("tag", "run.*")
    )
    updates = (
        join_skewed(keyphrases, latest_runs, run_keys, "left_semi")
        .groupBy(*run_keys, "keyphrase")
        .agg(F.max("score").alias("score"))
    )
    if table.labels():
        updates = materialize(updates)
        changed_tags = (
            updates.join(existing, existing.columns, "left_anti")
            .select("tag")
            .distinct()
        )
        updates = join_skewed(updates, changed_tags, ["tag"], "left_semi")
    table.write(updates)


def upsert_latest_keyphrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Maintain a table of each tag's latest run, handling late and out-of-order arrivals.

    If the table does not exist in ``output``, it is initialized from the runs before ``since`` (epoch seconds).
    """
    table = Output(spark, output)[layouts.LATEST_KEYPHRASES]
    keyphrases = read_valid_keyphrases(spark, data_dir)
    if not table.labels():
        _upsert_latest_runs(table, keyphrases.filter(F.col("run_epoch") < since))
        keyphrases = keyphrases.filter(F.col("run_epoch") >= since)
    _upsert_latest_runs(table, keyphrases)
    return table.read()
