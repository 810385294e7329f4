"""Jobs that maintain the registry of requested corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.keys import extract_id
from keyloom.operators import lifecycle
from keyloom.operators.requests import parse_requests, request_body
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_table
from keyloom.sources.tables import Output
from keyloom.workspace import materialize

__all__ = [
    "delete_corpora",
    "ready_corpora_scan",
    "register_corpus_requests",
    "registry_current_state",
    "retry_failed_corpora",
]


def store_requests(tables: Output, raw: DataFrame, parsed: DataFrame) -> None:
    """Quarantine rejected requests with their bodies, and store the configs of accepted requests."""
    rejected = raw.join(
        parsed.filter("state = 'REJECTED'").select("corpus_id", "reason"), "corpus_id"
    )
    accepted = parsed.filter("state != 'REJECTED'")
    tables.publish(
        {
            layouts.quarantine_layout("corpus_requests"): rejected,
            layouts.CONFIGS: accepted,
        }
    )


def read_histories(
    spark: SparkSession, data_dir: str, tables: Output | None = None
) -> DataFrame:
    """Return the lifecycle history of each accepted request, including any build recorded in ``tables``."""
    parsed = materialize(parse_requests(read_table(spark, data_dir, "corpus_requests")))
    registry = tables and tables[layouts.REGISTRY].read()
    return lifecycle.replay(
        parsed, read_table(spark, data_dir, "corpus_events"), registry
    )


def merge_into_registry(
    tables: Output, histories: DataFrame, label: str | None = None
) -> None:
    """Insert, update or remove registry entries to reflect the given histories."""
    registry = tables[layouts.REGISTRY]
    registry.write(lifecycle.registry_changes(histories, registry.read()), label)


def current_registry(tables: Output) -> DataFrame:
    """Return the registry entries that are not marked REMOVED."""
    return (
        tables[layouts.REGISTRY]
        .read()
        .filter("state != 'REMOVED'")
        .drop("recipe", "build")
    )


def register_corpus_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and validate raw requests, apply defaults, and insert the accepted ones into the registry.

    Existing entries keep their current state, so removed entries are not recreated.
    """
    tables = Output(spark, output)
    raw = read_table(spark, data_dir, "corpus_requests")
    parsed = materialize(parse_requests(raw))
    registry = tables[layouts.REGISTRY]
    inserts = parsed.filter("state != 'REJECTED'").join(
        registry.read(), "corpus_id", "left_anti"
    )
    run_in_parallel(
        spark,
        lambda: store_requests(tables, raw, parsed),
        lambda: registry.write(
            inserts.selectExpr(
                "*", "received_at AS changed_at", "null AS recipe", "null AS build"
            )
        ),
    )
    return parsed.drop("received_at", "reason")


def registry_current_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay requests and lifecycle events into the current registry."""
    tables = Output(spark, output)
    merge_into_registry(tables, read_histories(spark, data_dir, tables))
    return current_registry(tables)


def delete_corpora(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all corpus deletion requests. Only READY or FAILED corpora can be deleted.

    The registry marks them DELETED until the deletion completes. Their data files are retained.
    """
    tables = Output(spark, output)
    histories = materialize(read_histories(spark, data_dir, tables))
    merge_into_registry(tables, histories)
    return lifecycle.resolve_delete_requests(
        histories, read_table(spark, data_dir, "corpus_events")
    )


def save_retry_list(tables: Output, retries: DataFrame) -> DataFrame:
    """Overwrite the retry list and its request bodies. Write the list last so it never references a missing request."""
    retries = materialize(retries)
    tables[layouts.RETRY_REQUESTS].write(retries)
    return tables[layouts.RETRY_LIST].write(retries)


def retry_failed_corpora(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the corpus names whose latest build failed, each with a retry request for the same source and settings."""
    tables = Output(spark, output)
    attempts = read_histories(spark, data_dir, tables).select("*", request_body())
    attempt_stats = attempts.groupBy("corpus_name").agg(
        F.expr(
            "max(struct(received_at, corpus_id, source_prefix, source_table, outcome, state, body)) AS newest"
        ),
        F.expr("count(*) AS attempts"),
        F.expr("count_if(outcome = 'FAILED') AS failures"),
    )
    failed = attempt_stats.select("*", "newest.*").filter("outcome = 'FAILED'")
    return save_retry_list(
        tables, failed.selectExpr("*", "state = 'FAILED' AS needs_delete")
    )


def ready_corpora_scan(
    spark: SparkSession, data_dir: str, dataset: str = "abstracts"
) -> DataFrame:
    """List a dataset's READY corpora with their build settings."""
    histories = read_histories(spark, data_dir).filter(
        F.col("corpus_name").startswith(f"{dataset}-")
    )
    ready = histories.filter("state = 'READY'").withColumn(
        "document_id", extract_id("corpus_name")
    )
    return ready.select(
        "corpus_id", "corpus_name", "document_id", "tag", "max_length", "top_k"
    )
