"""Join selections computed on narrow rows back to the full documents, so that text is shuffled at most once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table


def row_key(documents: DataFrame) -> Column:
    """Build the join key column ``key`` from a row's ``doc_id`` and a hash of all its values.

    The key is never null, distinguishes different rows that share an ID, and is identical for duplicate rows.
    """
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in documents.columns]
    content_hash = F.xxhash64(
        *(
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        )
    )
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


def join_selected_documents(documents: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each row of ``selections`` once, joined to its document as the struct column ``row``.

    ``selections`` must have a unique ``key`` and an ``occurrences`` column counting the documents with that key.
    """
    # Nest the document columns in a struct to avoid name collisions with internal columns.
    keyed_documents = documents.select(row_key(documents), F.struct("*").alias("row"))
    selections = materialize_as_table(selections)
    unique_documents = join_skewed(
        keyed_documents, selections.filter("occurrences = 1"), ["key"]
    )
    duplicate_keys = selections.filter("occurrences > 1")
    if duplicate_keys.isEmpty():
        return unique_documents
    return unique_documents.unionByName(
        join_skewed(keyed_documents, duplicate_keys, ["key"]).dropDuplicates(["key"])
    )
