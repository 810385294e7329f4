"""Jobs that select the documents in each corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig, RowFilter
from keyloom.functions.keys import extract_dataset, parent_folder
from keyloom.operators import manifests, requests
from keyloom.operators.groups import top_per_group
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_table
from keyloom.sources.tables import Output
from keyloom.workspace import materialize, materialize_as_table

__all__ = [
    "manifest_from_objects",
    "manifest_from_table",
    "plan_experiment_corpora",
    "request_manifests",
]

# Source table jobs cover February to June 2025 unless their config overrides the range.
DEFAULT_TABLE_CONFIG = JobConfig(rows=RowFilter(start=1738368000, end=1751328000000))


def read_text_objects(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_table(spark, data_dir, "text_objects", prefix)


def read_folder_documents(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Read the documents in all ID folders, using the folder name as ``corpus_id``."""
    return manifests.corpus_documents(
        read_text_objects(spark, data_dir, prefix)
    ).withColumnRenamed("corpus", "corpus_id")


def select_feed_documents(source_rows: DataFrame, config: JobConfig) -> DataFrame:
    """Filter source rows according to ``config``, using the feed as ``corpus_id``."""
    selected = manifests.filter_source_rows(
        source_rows, config.settings.language_code, config.rows
    )
    return selected.selectExpr("feed AS corpus_id", "file_id", "doc_id", "text")


def manifest_from_objects(
    spark: SparkSession, data_dir: str, output: str | None = None, prefix: str = ""
) -> DataFrame:
    """Write a four-part manifest of the objects in each ID folder, and quarantine the remaining objects."""
    tables = Output(spark, output)
    manifest = manifests.object_manifest(
        read_folder_documents(spark, data_dir, prefix), ["corpus_id"]
    )
    invalid = manifests.invalid_objects(read_text_objects(spark, data_dir, prefix))
    written, _ = run_in_parallel(
        spark,
        lambda: tables[layouts.MANIFEST].write(manifest),
        lambda: tables[
            layouts.quarantine_layout("text_objects", "object_key string")
        ].write(invalid),
    )
    return written.selectExpr(
        "corpus_id AS corpus", "int(part) AS part_no", "object_key", "text"
    )


def manifest_from_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Export the source rows for a time range, language and country as one manifest per feed."""
    documents = select_feed_documents(
        read_table(spark, data_dir, "source_texts"),
        DEFAULT_TABLE_CONFIG.updated(config),
    )
    written = Output(spark, output)[layouts.MANIFEST].write(
        manifests.row_manifest(documents, ["corpus_id"])
    )
    return written.selectExpr("corpus_id AS feed", "part AS file_id", "doc_id", "text")


def build_request_manifest(
    spark: SparkSession, data_dir: str, parsed_requests: DataFrame
) -> DataFrame:
    """Build a combined manifest for parsed requests, each of which specifies its own source."""

    def build_object_manifest() -> DataFrame:
        return requests.requested_objects(
            parsed_requests, read_table(spark, data_dir, "text_objects")
        )

    def build_row_manifest() -> DataFrame:
        selected = requests.requested_rows(
            parsed_requests, read_table(spark, data_dir, "source_texts")
        )
        return manifests.row_manifest(materialize_as_table(selected), ["corpus_id"])

    object_manifest, row_manifest = run_in_parallel(
        spark, build_object_manifest, build_row_manifest
    )
    return object_manifest.unionByName(row_manifest)


def request_manifests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write manifests for all valid requests in one batch, and record requests that match no documents as failures."""
    tables = Output(spark, output)
    parsed = materialize(
        requests.parse_requests(read_table(spark, data_dir, "corpus_requests"))
    )
    pending = parsed.filter("state = 'CREATING'")
    manifest = tables[layouts.MANIFEST].write(
        build_request_manifest(spark, data_dir, pending), replacing=pending
    )
    unmatched = pending.join(
        manifest.select("corpus_id").distinct(), "corpus_id", "left_anti"
    )
    failures = unmatched.selectExpr(
        "corpus_id", "'FAILED' AS state", "'selects no document' AS reason"
    )
    tables[layouts.FAILURES].write(failures, replacing=pending)
    file_id = "if(object_key IS NULL, part, null) AS file_id"
    return manifest.selectExpr("corpus_id", "object_key", file_id, "doc_id", "text")


def plan_experiment_corpora(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = 1000,
    names: Sequence[str] = (),
) -> DataFrame:
    """Write per-document and per-folder corpus requests for an experiment, up to ``limit`` of each per dataset.

    If ``names`` are given, only those corpora are planned.
    """
    listing = manifests.with_object_corpus(
        read_table(spark, data_dir, "text_objects")
    ).filter("corpus IS NOT NULL")
    if names:
        listing = listing.filter(F.col("corpus").isin(*names))
    prefix_by_mode = F.create_map(
        F.lit("document"), "object_key", F.lit("folder"), parent_folder("object_key")
    )
    runs = listing.select(
        extract_dataset("corpus").alias("dataset"),
        F.expr("corpus AS corpus_name"),
        F.explode(prefix_by_mode).alias("plan_mode", "source_prefix"),
    )
    plan = materialize(
        top_per_group(
            runs.distinct(),
            ["dataset", "plan_mode"],
            ["source_prefix"],
            limit,
            "run_no",
        )
    )
    planned_requests = plan.select(
        "*", requests.request_body("corpus_name", "source_prefix")
    )
    Output(spark, output)[layouts.PLANNED_REQUESTS].write(planned_requests)
    return plan.select("dataset", "plan_mode", "run_no", "corpus_name", "source_prefix")
