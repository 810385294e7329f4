"""Parse and validate corpus requests, and select the documents that match them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyloom.config import METRICS, EPOCH_SECONDS_THRESHOLD, RowFilter, Settings
from keyloom.functions.decoding import parse_json
from keyloom.operators.groups import join_skewed, join_texts
from keyloom.operators.manifests import assign_object_parts
from keyloom.workspace import materialize

# Number of salt buckets. Each request is replicated per bucket to spread the join on a hot prefix across tasks.
PREFIX_SALTS = 16

# For up to this many requests, prefix filters (or feed and time range filters) are pushed down to the scan.
MAX_NAMED_SOURCES = 64

_DAY_MS = 86_400_000
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class _Field(NamedTuple):
    column: str
    kind: str
    default: str


# Supported request body fields, with defaults as SQL expressions. All other fields are ignored.
_FIELDS = {
    "CorpusName": _Field("corpus_name", "string", "null"),
    "Tag": _Field("tag", "string", "corpus_name"),
    "SourcePrefix": _Field("source_prefix", "string", "''"),
    "SourceTable": _Field("source_table", "string", "''"),
    "LanguageCode": _Field("language_code", "string", f"'{Settings.language_code}'"),
    "CountryCode": _Field("country_code", "string", f"'{RowFilter.country_code}'"),
    "StartTimestamp": _Field("start_ms", "bigint", f"{RowFilter.start}"),
    "EndTimestamp": _Field("end_ms", "bigint", "unix_seconds(received_at)"),
    "DistanceMetric": _Field("metric", "string", f"'{Settings.metric}'"),
    "TopK": _Field("top_k", "int", f"{Settings.top_k}"),
    "DistanceThreshold": _Field(
        "distance_threshold", "double", f"{Settings.distance_threshold}"
    ),
    "MaxLength": _Field("max_length", "int", f"{Settings.max_length}"),
    "PosPattern": _Field("pos_pattern", "string", "''"),
}

_REJECTION_REASON_SQL = f"""CASE
    WHEN unreadable THEN 'the body is no JSON object'
    WHEN misfit IS NOT NULL THEN misfit || ' does not fit its type'
    WHEN corpus_name IS NULL THEN 'CorpusName is missing'
    WHEN max_length < 2 THEN 'MaxLength is below 2'
    WHEN metric NOT IN {METRICS} THEN 'DistanceMetric is unknown'
    WHEN abs(distance_threshold) = double('inf') THEN 'DistanceThreshold is out of range'
    WHEN try_multiply(least(start_ms, end_ms, 0), 1000) IS NULL THEN 'a timestamp is out of range'
END"""

# This compares the raw time bounds, before they are converted to milliseconds.
_IS_UNSATISFIABLE_SQL = """start_ms >= end_ms OR length(language_code) != 2 OR length(country_code) NOT IN (0, 2)
    OR top_k < 1 OR (source_prefix = '' AND source_table = '')"""


def _try_cast_sql(name: str, data_type: str) -> str:
    """Build SQL that casts a body field to ``data_type``, or to null on a mismatch. Numbers may be quoted."""
    if data_type == "string":
        return (
            f"if(schema_of_variant(body.{name}) = 'STRING', string(body.{name}), null)"
        )
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return (
        f"try_cast(regexp_extract(string(body.{name}), r'{pattern}', 0) AS {data_type})"
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each raw request into ``received_at``, an initial ``state`` and its settings, with defaults applied.

    A malformed or invalid request is REJECTED, with a ``reason`` and null settings. A valid request that
    cannot select or return anything is FAILED. All others are CREATING.
    """
    metadata_columns = ("corpus_id", "received_at")
    fields = _FIELDS.items()
    body = parse_json(
        "body", "struct<" + ", ".join(f"{name}: variant" for name in _FIELDS) + ">"
    )
    typed = requests.select(*metadata_columns, body.alias("body")).selectExpr(
        "*",
        *(
            f"{_try_cast_sql(name, field.kind)} AS {field.column}"
            for name, field in fields
        ),
    )
    type_checks = (
        f"WHEN {field.column} IS NULL AND string(body.{name}) IS NOT NULL THEN '{name}'"
        for name, field in fields
    )
    with_defaults = typed.selectExpr(
        *metadata_columns,
        "body IS NULL AS unreadable",
        f"CASE {' '.join(type_checks)} END AS misfit",
        *(
            f"nvl({field.column}, {field.default}) AS {field.column}"
            for _, field in fields
        ),
    )
    output_exprs = {field.column: field.column for _, field in fields}
    output_exprs.update(
        {
            name: f"if({name} < {EPOCH_SECONDS_THRESHOLD}, try_multiply({name}, 1000), {name})"
            for name in ("start_ms", "end_ms")
        }
    )
    return with_defaults.selectExpr(
        "*", f"{_REJECTION_REASON_SQL} AS reason"
    ).selectExpr(
        *metadata_columns,
        "reason",
        f"CASE WHEN reason IS NOT NULL THEN 'REJECTED' WHEN {_IS_UNSATISFIABLE_SQL} THEN 'FAILED' ELSE 'CREATING' END AS state",
        *(
            f"if(reason IS NULL, {expr}, null) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def request_body(*columns: str) -> Column:
    """Serialize the given setting columns as a JSON request body. Defaults to all settings of a parsed request."""

    def field_value(name: str) -> Column:
        is_time_bound = name in ("start_ms", "end_ms")
        return F.expr(
            f"if({name} < {EPOCH_SECONDS_THRESHOLD}, {name} div 1000, {name})"
            if is_time_bound
            else name
        )

    fields = (
        field_value(field.column).alias(name)
        for name, field in _FIELDS.items()
        if field.column in columns or not columns
    )
    return F.to_json(F.struct(*fields)).alias("body")


def _collect_if_small(sources: DataFrame) -> list[Row] | None:
    rows = sources.head(MAX_NAMED_SOURCES + 1)
    return rows if len(rows) <= MAX_NAMED_SOURCES else None


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def requested_objects(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Build the manifest of the objects under each request's ``source_prefix``.

    Each object key is truncated to every requested prefix length, which turns prefix matching into an equi-join.
    Only keys are joined and ranked, so each text is shuffled at most once, however many requests select it.
    """
    prefix_requests = requests.filter("source_prefix != ''").select(
        "corpus_id", "source_prefix"
    )
    objects = objects.filter("text IS NOT NULL").select("object_key", "text")
    if (
        sources := _collect_if_small(prefix_requests.select("source_prefix"))
    ) is not None:
        objects = objects.filter(
            _any_of(F.col("object_key").startswith(prefix) for (prefix,) in sources)
        )
        lengths = sorted({len(prefix) for (prefix,) in sources})
    else:
        # Safe to collect: the number of distinct lengths is bounded by the length of the longest prefix.
        lengths = prefix_requests.selectExpr(
            "sort_array(collect_set(length(source_prefix)))"
        ).first()[0]
    lengths_sql = f"filter(cast(array({', '.join(map(str, lengths))}) AS array<int>), size -> size <= length(object_key))"
    prefixes = objects.selectExpr(
        "object_key",
        f"int(pmod(xxhash64(object_key), {PREFIX_SALTS})) AS salt",
        f"explode(transform({lengths_sql}, size -> left(object_key, size))) AS source_prefix",
    )
    salted = prefix_requests.selectExpr(
        "*", f"explode(sequence(0, {PREFIX_SALTS - 1})) AS salt"
    )
    selected = materialize(
        join_skewed(prefixes, salted, ["source_prefix", "salt"]).select(
            "corpus_id", "object_key"
        )
    )
    return join_texts(
        objects, assign_object_parts(selected, ["corpus_id"]), ["object_key"]
    )


def requested_rows(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``corpus_id``, ``file_id``, ``doc_id`` and ``text`` for the rows that match each table request.

    Each request is expanded to the days in its range on which its feed has rows. Adding the day to the join key
    reduces skew from hot feeds and avoids comparing rows with requests for other time ranges.
    """
    source_keys = ["feed", "language_code", "country_code"]
    table_requests = requests.filter("source_prefix = ''").withColumnRenamed(
        "source_table", "feed"
    )
    if (
        sources := _collect_if_small(
            table_requests.select("feed", "start_ms", "end_ms")
        )
    ) is not None:
        timestamp = F.col("timestamp_ms")
        rows = rows.filter(
            _any_of(
                (F.col("feed") == feed) & timestamp.between(start, end)
                for feed, start, end in sources
            )
        )
    rows = rows.withColumn("day", F.expr(f"timestamp_ms div {_DAY_MS}"))
    source_days = rows.select(*source_keys, "day").distinct()
    request_days = join_skewed(
        table_requests.select("corpus_id", *source_keys, "start_ms", "end_ms"),
        source_days,
        source_keys,
    )
    request_days = request_days.filter(
        f"day BETWEEN start_ms div {_DAY_MS} AND end_ms div {_DAY_MS}"
    )
    selected = join_texts(
        rows.filter("text IS NOT NULL"), request_days, [*source_keys, "day"]
    )
    selected = selected.filter("timestamp_ms >= start_ms AND timestamp_ms < end_ms")
    return selected.select("corpus_id", "file_id", "doc_id", "text")
