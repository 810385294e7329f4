"""Corpus lifecycle state transitions: CREATING, then READY or FAILED, then DELETED, then removed.

A corpus never returns to an earlier state, so its history consists of three transitions, each the first
matching event after the previous one. They are computed with min aggregates, which avoids collecting or
sorting a corpus's events and makes duplicate events harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.groups import join_skewed

_EVENT_SQL = "struct(event_time, event_id, kind)"

# Synthetic event for a request that failed on receipt. Its null timestamp sorts before every real event.
_FAILED_ON_RECEIPT_SQL = (
    "struct(timestamp(null) AS event_time, bigint(null) AS event_id, 'failed' AS kind)"
)
_BUILD_EVENT_SQL = """struct(
    build.ended_at AS event_time, bigint(null) AS event_id, if(build.outcome = 'READY', 'succeeded', 'failed') AS kind
)"""

# SQL template that maps a state to its ordinal in the lifecycle.
_STATE_ORDER_SQL = (
    "decode({}, 'CREATING', 1, 'READY', 2, 'FAILED', 2, 'DELETED', 3, 'REMOVED', 4, 0)"
)


def replay(
    requests: DataFrame, events: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Replay events to derive the transitions and current state of each parsed request that wasn't rejected.

    Adds the events ``built``, ``deleted`` and ``removed`` (null until reached), the build's ``outcome``
    (CREATING, READY or FAILED) and ``changed_at``, and updates ``state``. A build recorded in the stored
    ``registry`` is treated as an event, and its outcome takes precedence over other events.
    """
    items = requests.filter("state != 'REJECTED'")
    event_log = events.selectExpr("corpus_id", f"{_EVENT_SQL} AS event")

    def find_next_event(
        transitions: DataFrame, previous_col: str, kind: str, output_col: str
    ) -> DataFrame:
        later_events = join_skewed(
            event_log.filter(f"event.kind = '{kind}'"), transitions, ["corpus_id"]
        ).filter(f"event > {previous_col}")
        return later_events.groupBy("corpus_id").agg(F.min("event").alias(output_col))

    build_events = event_log.filter("event.kind IN ('succeeded', 'failed')")
    build_events = build_events.union(
        items.filter("state = 'FAILED'").selectExpr("corpus_id", _FAILED_ON_RECEIPT_SQL)
    )
    if registry is not None:
        build_events = build_events.union(
            registry.filter("build IS NOT NULL").selectExpr(
                "corpus_id", _BUILD_EVENT_SQL
            )
        )
    override_kind = F.expr(
        "max(event.kind) FILTER (WHERE event.event_id IS NULL) AS own_kind"
    )
    built = build_events.groupBy("corpus_id").agg(
        F.min("event").alias("built"), override_kind
    )
    deleted = find_next_event(built, "built", "delete_requested", "deleted")
    removed = find_next_event(deleted, "deleted", "delete_done", "removed")
    for transitions in (built, deleted, removed):
        items = items.join(transitions, "corpus_id", "left")
    outcome = "decode(nvl(own_kind, built.kind), 'succeeded', 'READY', 'failed', 'FAILED', 'CREATING')"
    return items.withColumns(
        {
            "outcome": F.expr(outcome),
            "state": F.expr(f"if(deleted IS NULL, {outcome}, 'DELETED')"),
            "changed_at": F.coalesce(
                "deleted.event_time", "built.event_time", "received_at"
            ),
        }
    )


def current_items(histories: DataFrame) -> DataFrame:
    """Return the replayed requests that have not been removed from the registry."""
    return histories.filter("removed IS NULL")


def registry_changes(histories: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the changes that sync the stored registry with the histories, never reverting to an earlier state."""
    items = histories.selectExpr(
        "corpus_id",
        "corpus_name",
        "if(removed IS NULL, state, 'REMOVED') AS state",
        "changed_at",
    )
    stored = registry.selectExpr(
        "corpus_id", "recipe", "build", "struct(state, changed_at) AS stored"
    )
    is_same_or_later = f"{_STATE_ORDER_SQL.format('state')} >= {_STATE_ORDER_SQL.format('stored.state')}"
    return items.join(stored, "corpus_id", "left").filter(
        f"{is_same_or_later} AND NOT struct(state, changed_at) <=> stored"
    )


def resolve_delete_requests(histories: DataFrame, events: DataFrame) -> DataFrame:
    """Return each distinct delete request's ``state_before``, ``outcome`` and whether it ``removed`` the item."""
    delete_requests = (
        events.filter("kind = 'delete_requested'")
        .selectExpr("corpus_id", f"{_EVENT_SQL} AS event")
        .distinct()
    )
    transitions = histories.select(
        "corpus_id", "outcome", "built", "deleted", "removed"
    )
    state_before = """CASE
        WHEN outcome IS NULL OR event > removed THEN null
        WHEN event > deleted THEN 'DELETED'
        WHEN event > built THEN outcome
        ELSE 'CREATING'
    END"""
    resolved = join_skewed(
        delete_requests, transitions, ["corpus_id"], "left"
    ).withColumn("state_before", F.expr(state_before))
    return resolved.selectExpr(
        "event.event_id",
        "corpus_id",
        "state_before",
        "if(state_before IS NULL, 'NOT_FOUND', if(event = deleted, 'ACCEPTED', 'IGNORED')) AS outcome",
        "event <=> deleted AND removed IS NOT NULL AS removed",
    )
