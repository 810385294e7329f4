"""Read published tables with the input table schemas, so that one job's output can be the next job's input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.keys import encode_folder_id
from keyloom.operators.groups import join_skewed, rank_within
from keyloom.sources import files, layouts
from keyloom.sources.tables import Layout, Output

# Dataset names assigned to plain files and topic files.
FILE_DATASET, TOPIC_DATASET = "files", "topics"


def _export_label(tables: Output) -> str:
    return f"builds-{len(tables[layouts.KEYPHRASES].labels())}"


def export_tag_folders(tables: Output) -> None:
    """Sync the tag folders with the built corpora. Each corpus is one run; other runs of its tag are preserved."""
    keyphrases_df = tables[layouts.KEYPHRASES].read()
    tag_table = tables[layouts.TAG_FOLDERS]
    run_keys = ["corpus_id", "run_epoch"]
    stale_runs_df = None
    if tag_table.labels():
        exported_runs_df = tag_table.read().select(*run_keys).distinct()
        stale_runs_df = exported_runs_df.join(
            keyphrases_df.select(*run_keys).distinct(), run_keys, "left_anti"
        )
        keyphrases_df = join_skewed(
            keyphrases_df, exported_runs_df, run_keys, "left_anti"
        )
    tag_table.write(
        files.encode_partition_tags(keyphrases_df), _export_label(tables), stale_runs_df
    )


def _read_stored_keyphrases(tables: Output) -> DataFrame:
    if _export_label(tables) in tables[layouts.TAG_FOLDERS].labels():
        keyphrases_df = files.decode_partition_tags(tables[layouts.TAG_FOLDERS].read())
    else:
        keyphrases_df = tables[layouts.KEYPHRASES].read()
    runs_df = keyphrases_df.unionByName(
        tables[layouts.KEYPHRASE_RUNS].read(), allowMissingColumns=True
    )
    file_name = F.concat_ws("-", "run_epoch", "corpus_id").alias("file_name")
    return runs_df.select("tag", file_name, "keyphrase", "score", "run_epoch")


def _partials(tables: Output, layout: Layout, value: str) -> DataFrame:
    """Read partial aggregates, treating each part as a file. Rows have no timestamp, so ``written_at`` is the epoch."""
    columns = (
        "'part-' || part AS file_name",
        "ngram_len",
        "ngram",
        value,
        "timestamp_seconds(0) AS written_at",
    )
    return tables[layout].read().selectExpr("corpus_id", *columns)


def _add_tag_and_object_key(
    df: DataFrame, folder: str, file_name_sql: str
) -> DataFrame:
    """Derive ``tag`` and ``object_key`` from ``dataset`` and ``document_id``. The key ends in ``file_name_sql``."""
    df = df.withColumn("id", encode_folder_id("document_id"))
    object_key_sql = (
        f"dataset || '/{folder}/id=' || id || '/' || {file_name_sql} AS object_key"
    )
    return df.selectExpr("*", "dataset || '-' || id AS tag", object_key_sql)


def _read_standalone_texts(tables: Output) -> DataFrame:
    records_df = (
        tables[layouts.DOCUMENT_RECORDS]
        .read()
        .selectExpr(f"'{FILE_DATASET}' AS dataset", "document_id", "text")
    )
    return tables[layouts.DOCUMENTS].read().unionByName(records_df)


def read_standalone_documents(tables: Output) -> DataFrame:
    """Return ``dataset``, ``tag``, a unique ``object_key`` and ``text`` for each loaded document not in a topic."""
    counts_df = (
        _read_standalone_texts(tables).groupBy("dataset", "document_id", "text").count()
    )
    copies_df = counts_df.selectExpr("*", "explode(sequence(1, count)) AS copy")
    keyed_df = _add_tag_and_object_key(
        copies_df, "documents", "md5(text) || '-' || copy || '.txt'"
    )
    return keyed_df.select("dataset", "tag", "object_key", "text")


def topic_documents(tables: Output) -> DataFrame:
    """Return the documents of the loaded topics, with the same schema as ``read_standalone_documents``."""
    df = (
        tables[layouts.TOPIC_DOCUMENTS]
        .read()
        .withColumn("dataset", F.lit(TOPIC_DATASET))
    )
    keyed_df = _add_tag_and_object_key(
        df.withColumnRenamed("topic_id", "document_id"),
        "documents",
        "document_name || '.txt'",
    )
    return keyed_df.select("dataset", "tag", "object_key", "text")


def read_document_tags(tables: Output) -> DataFrame:
    """Return ``dataset`` and ``tag`` for every loaded document, skipping the text comparison that unique keys need."""
    standalone_df = _add_tag_and_object_key(
        _read_standalone_texts(tables), "documents", "''"
    ).select("dataset", "tag")
    return standalone_df.union(topic_documents(tables).select(*standalone_df.columns))


def read_gold_lists(tables: Output) -> DataFrame:
    """Return ``tag``, ``object_key`` and the non-empty ``keyphrases`` of each loaded gold record.

    Each document's object keys are numbered in ascending order of ``keyphrases``.
    """
    gold_df = (
        tables[layouts.GOLD]
        .read()
        .withColumn("keyphrases", F.filter("keyphrases", lambda phrase: phrase != ""))
    )
    ranked_df = rank_within(
        gold_df, ["dataset", "document_id"], ["keyphrases"], "list_no"
    )
    keyed_df = _add_tag_and_object_key(
        ranked_df, "keyphrases", "format_string('%019d.json', list_no)"
    )
    return keyed_df.select("tag", "object_key", "keyphrases")


def _read_text_objects(tables: Output) -> DataFrame:
    documents_df = read_standalone_documents(tables).union(topic_documents(tables))
    return documents_df.selectExpr(
        "object_key", "text", "timestamp_seconds(0) AS modified_at"
    )


def _read_gold_objects(tables: Output) -> DataFrame:
    body_sql = "to_json(struct(keyphrases)) AS body"
    return read_gold_lists(tables).selectExpr(
        "object_key", body_sql, "timestamp_seconds(0) AS modified_at"
    )


# Maps each input table to the published tables it can be derived from and the function that reads them.
_INPUT_READERS = {
    "stored_keyphrases": (
        [layouts.KEYPHRASES, layouts.KEYPHRASE_RUNS],
        _read_stored_keyphrases,
    ),
    "text_objects": (
        [layouts.DOCUMENTS, layouts.DOCUMENT_RECORDS, layouts.TOPIC_DOCUMENTS],
        _read_text_objects,
    ),
    "gold_objects": ([layouts.GOLD], _read_gold_objects),
    **{
        f"{value}_partials": ([layout], partial(_partials, layout=layout, value=value))
        for value, layout in (
            ("freq", layouts.PARTIAL_FREQUENCIES),
            ("contrib", layouts.PARTIAL_CONTRIBUTIONS),
        )
    },
}


def read_as_input(tables: Output, name: str) -> DataFrame | None:
    """Read the named input table from an output folder, or return None if none of its source tables is published."""
    source_layouts, reader = _INPUT_READERS.get(name, ([], None))
    return (
        reader(tables)
        if any(tables[layout].labels() for layout in source_layouts)
        else None
    )
