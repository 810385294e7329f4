"""Streaming updates to the registry from lifecycle events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.operators import lifecycle
from keyloom.operators.requests import parse_requests
from keyloom.plans.registry import current_registry, merge_into_registry
from keyloom.sources import layouts
from keyloom.sources.inputs import read_stream, read_table
from keyloom.sources.tables import Output
from keyloom.streaming.runner import process_available_batches
from keyloom.workspace import materialize

__all__ = ["stream_registry_state"]


def stream_registry_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update the registry from a stream that may contain late, out-of-order and duplicate events.

    A late event can make previously ignored state transitions valid. All events are therefore logged, and the
    corpora affected by each micro-batch are replayed from the event log.
    """
    tables = Output(spark, output)
    event_log = tables[layouts.EVENT_LOG]
    registry = tables[layouts.REGISTRY]
    requests = materialize(
        parse_requests(read_table(spark, data_dir, "corpus_requests"))
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        corpus_ids = event_log.write(batch, label).select("corpus_id")
        affected_requests = requests.join(
            corpus_ids.distinct(), "corpus_id", "left_semi"
        )
        histories = lifecycle.replay(
            affected_requests,
            event_log.read_touched(label, ["corpus_id"]),
            registry.read(),
        )
        merge_into_registry(tables, histories, label)

    unregistered_requests = requests.join(registry.read(), "corpus_id", "left_anti")
    merge_into_registry(
        tables, lifecycle.replay(unregistered_requests, event_log.read())
    )
    events = read_stream(spark, data_dir, "corpus_events", max_files).filter(
        "corpus_id IS NOT NULL"
    )
    process_available_batches(events, tables, "events", process_batch)
    return current_registry(tables)
