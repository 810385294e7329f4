"""Build manifests, which list the documents in a corpus along with their part and position.

A manifest has the corpus's key columns, ``part``, ``position``, ``text``, and ``object_key`` or ``doc_id`` to
identify the source. Order matters: a phrase's weight comes from the first document in the part that contains it.
Positions are computed from keys alone, to avoid sorting the texts just to number them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.config import RowFilter
from keyloom.functions.keys import corpus_name
from keyloom.operators.groups import join_skewed, join_texts, rank_within
from keyloom.workspace import materialize_as_table

OBJECT_PARTS = (1, 2, 3, 4)

# A row's position is its doc_id shifted left by this many bits. The low bits order rows with the same id.
REPEAT_BITS = 12


def with_object_corpus(objects: DataFrame) -> DataFrame:
    """Derive ``corpus`` from each text object's id folder, or null if the key has a different format."""
    return objects.select(
        corpus_name("object_key").alias("corpus"), "object_key", "text"
    )


def corpus_documents(objects: DataFrame) -> DataFrame:
    """Return the objects that are in an id folder and have non-null text."""
    return with_object_corpus(objects).filter("corpus IS NOT NULL AND text IS NOT NULL")


def invalid_objects(objects: DataFrame) -> DataFrame:
    """Return the keys of objects with no id folder or no text, each with a ``reason``."""
    invalid = with_object_corpus(objects).filter("corpus IS NULL OR text IS NULL")
    return invalid.selectExpr(
        "object_key",
        "if(corpus IS NULL, 'key is in no id folder', 'no text') AS reason",
    )


def assign_object_parts(objects: DataFrame, keys: list[str]) -> DataFrame:
    """Sort each corpus's ``object_key`` values and split them into four equal parts, with the remainder in the last."""
    ranked = rank_within(
        objects.select(*keys, "object_key"),
        keys,
        ["object_key"],
        "position",
        "_documents",
    )
    num_parts = len(OBJECT_PARTS)
    part = f"least((position - 1) div nullif(_documents div {num_parts}, 0) + 1, {num_parts}) AS part"
    return ranked.selectExpr("*", part, "bigint(null) AS doc_id").drop("_documents")


def object_manifest(documents: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each document a part and position. ``object_key`` must be unique within a corpus."""
    return join_texts(
        documents, assign_object_parts(documents, keys), [*keys, "object_key"]
    )


def filter_source_rows(
    rows: DataFrame, language_code: str, row_filter: RowFilter
) -> DataFrame:
    """Filter source rows by language, time range and country, dropping null texts. Supports streaming input."""
    rows = rows.filter(
        f"timestamp_ms >= {row_filter.start_ms} AND timestamp_ms < {row_filter.end_ms} AND text IS NOT NULL"
    )
    rows = rows.filter(F.col("language_code") == language_code)
    return (
        rows
        if row_filter.country_code is None
        else rows.filter(F.col("country_code") == row_filter.country_code)
    )


def row_manifest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Build a manifest with one part per source file, ordered by ``doc_id`` and then ``text``.

    Only rows with a duplicate id within a part are ranked, unless a position would overflow.
    """
    rows = rows.withColumnRenamed("file_id", "part").selectExpr(
        "*", "string(null) AS object_key"
    )
    doc_keys = [*keys, "part", "doc_id"]
    overflows = f"count >= {1 << REPEAT_BITS} OR try_multiply(doc_id, {2 << REPEAT_BITS}L) IS NULL"
    ids_to_rank = materialize_as_table(
        rows.groupBy(*doc_keys).count().filter(f"count > 1 OR {overflows}")
    )
    if not ids_to_rank.filter(overflows).isEmpty():
        return rank_within(rows, [*keys, "part"], ["doc_id", "text"], "position")
    unique_rows, duplicate_rows = (
        join_skewed(rows, ids_to_rank, doc_keys, how)
        for how in ("left_anti", "left_semi")
    )
    base = F.shiftleft(F.col("doc_id").cast("bigint"), REPEAT_BITS)
    offset = F.row_number().over(Window.partitionBy(*doc_keys).orderBy("text"))
    return unique_rows.withColumn("position", base).unionByName(
        duplicate_rows.withColumn("position", base + offset)
    )
