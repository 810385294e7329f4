"""Jobs that ingest labelled datasets as documents and gold records, upserting by id."""

from __future__ import annotations

import time
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import RowFilter, Settings
from keyloom.functions import text
from keyloom.functions.decoding import parse_json, utf8_text
from keyloom.functions.keys import file_stem
from keyloom.functions.tokens import detokenize, restore_brackets
from keyloom.operators.groups import join_skewed, join_texts, rank_within
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_table
from keyloom.sources.published import FILE_DATASET, TOPIC_DATASET
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import Layout, Output
from keyloom.workspace import materialize

__all__ = [
    "ingest_article_datasets",
    "ingest_detokenized_dataset",
    "ingest_document_files",
    "ingest_key_files",
    "ingest_token_datasets",
    "ingest_topic_files",
]

# Datasets that need special handling: Treebank tokens, escaped brackets, and separate title and abstract.
TREEBANK_DATASET = "crowd"
ESCAPED_DATASET = "indexed"
TITLED_DATASET = "press"

_TOPICS_SCHEMA = (
    "map<string, struct<documents: map<string, variant>, keyphrases: array<variant>>>"
)
_TOPICS_AS_STRINGS_SQL = f"""if(
    forall(map_values(json), topic -> topic IS NOT NULL AND forall(
        nvl(map_values(topic.documents), array()) || nvl(topic.keyphrases, array()),
        value -> nvl(schema_of_variant(value), 'VOID') IN ('STRING', 'VOID')
    )),
    cast(json AS {_TOPICS_SCHEMA.replace("variant", "string")}),
    null
)"""

# Folder and extension for each kind of dataset file.
FILE_KINDS = {
    "document": ("docs", "txt"),
    "keys": ("keys", "key"),
    "topics": ("topics", "json"),
}
_UNREADABLE_REASON_SQL = """CASE
    WHEN kind = 'topics' AND topics IS NULL THEN 'not UTF-8, or not complete JSON of topics'
    WHEN kind != 'other' AND content IS NULL THEN 'not UTF-8'
END"""

# A loader's output rows by target table. The documents table comes first.
Contents = dict[Layout, DataFrame]


def _token_records(kind: str, rows: DataFrame, text_column: Column) -> Contents:
    is_valid = F.expr("document_id IS NOT NULL AND tokens IS NOT NULL")
    invalid_rows = rows.filter(~is_valid).withColumn(
        "reason", F.lit("no id or no token list")
    )
    documents = rows.filter(is_valid).select(
        "dataset",
        "document_id",
        text_column.alias("text"),
        F.expr("nvl(keyphrases, array()) AS keyphrases"),
    )
    quarantine = layouts.quarantine_layout(kind, SCHEMAS["token_rows"])
    return {
        layouts.DOCUMENTS: documents,
        layouts.GOLD: documents,
        quarantine: invalid_rows,
    }


def _load_plain_tokens(spark: SparkSession, data_dir: str) -> Contents:
    rows = read_table(spark, data_dir, "token_rows").filter(
        F.col("dataset") != TREEBANK_DATASET
    )
    raw_text = F.array_join("tokens", " ")
    unescaped_text = F.when(
        F.col("dataset") == ESCAPED_DATASET, restore_brackets(raw_text)
    ).otherwise(raw_text)
    return _token_records("plain_tokens", rows, unescaped_text)


def ingest_token_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the datasets stored as plain token lists, unescaping parentheses."""
    Output(spark, output).publish(contents := _load_plain_tokens(spark, data_dir))
    return contents[layouts.DOCUMENTS]


def _load_treebank_tokens(spark: SparkSession, data_dir: str) -> Contents:
    rows = read_table(spark, data_dir, "token_rows").filter(
        F.col("dataset") == TREEBANK_DATASET
    )
    return _token_records("treebank_tokens", rows, detokenize("tokens"))


def ingest_detokenized_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the dataset of Treebank tokens as detokenized text."""
    Output(spark, output).publish(contents := _load_treebank_tokens(spark, data_dir))
    return contents[layouts.DOCUMENTS].drop("dataset")


def _load_articles(spark: SparkSession, data_dir: str) -> Contents:
    rows = read_table(spark, data_dir, "article_rows").fillna(
        "", ["title", "abstract", "full_text"]
    )
    combined_text = F.when(
        F.col("dataset") == TITLED_DATASET,
        F.concat_ws("\n", "title", "abstract", "full_text"),
    )
    document_ids = rank_within(
        rows.select("dataset", "row_no"), ["dataset"], ["row_no"], "document_id"
    )
    articles = join_texts(
        rows.withColumn("text", F.coalesce(combined_text, "full_text")),
        document_ids,
        ["dataset", "row_no"],
    )
    documents = articles.selectExpr(
        "dataset",
        "document_id",
        "row_no",
        "text",
        "nvl(keywords, array()) AS keyphrases",
    )
    return {layouts.DOCUMENTS: documents, layouts.GOLD: documents}


def ingest_article_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the datasets without ids: build each article's text from its fields and assign ids in source order."""
    Output(spark, output).publish(contents := _load_articles(spark, data_dir))
    return contents[layouts.DOCUMENTS]


def parse_files(files: DataFrame) -> DataFrame:
    """Parse dataset files, adding ``kind``, ``size_bytes``, ``document_id`` (the file stem) and the parsed content.

    The content is ``text`` for documents, ``keyphrases`` for key files, or a ``topics`` map for topic files.
    Unreadable files get a ``reason`` instead, and are the only ones that retain ``file_bytes``.
    """
    stems = {
        kind: file_stem("file_path", *path_spec)
        for kind, path_spec in FILE_KINDS.items()
    }
    kind = F.coalesce(
        *(F.when(stem.isNotNull(), kind) for kind, stem in stems.items()),
        F.lit("other"),
    )
    classified = files.withColumns(
        {"kind": kind, "document_id": F.coalesce(*stems.values())}
    )
    classified = classified.withColumns(
        {
            "size_bytes": F.length("file_bytes").cast("bigint"),
            "content": utf8_text("file_bytes"),
        }
    )
    phrases = F.filter(text.lines("content"), lambda line: F.size(text.words(line)) > 1)
    parsed = classified.withColumns(
        {
            "text": F.when(
                F.col("kind") == "document", F.regexp_replace("content", "\r\n?", "\n")
            ),
            "keyphrases": F.when(
                (F.col("kind") == "keys") & F.isnotnull("content"), phrases
            ),
            "topics": F.when(
                F.col("kind") == "topics",
                parse_json("content", _TOPICS_SCHEMA, _TOPICS_AS_STRINGS_SQL),
            ),
        }
    )
    validated = parsed.withColumn("reason", F.expr(_UNREADABLE_REASON_SQL)).drop(
        "content"
    )
    return validated.withColumn("file_bytes", F.expr("nvl2(reason, file_bytes, null)"))


def document_records(
    files: DataFrame,
    language_code: str = Settings.language_code,
    country_code: str = RowFilter.country_code,
) -> Contents:
    metadata = {
        "timestamp_ms": time.time_ns() // 1_000_000,
        "language_code": language_code,
        "country_code": country_code,
    }
    records = files.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    return {
        layouts.DOCUMENT_RECORDS: records.filter("kind = 'document' AND reason IS NULL")
    }


def key_records(files: DataFrame) -> Contents:
    return {
        layouts.GOLD: files.filter("kind = 'keys' AND reason IS NULL").withColumn(
            "dataset", F.lit(FILE_DATASET)
        )
    }


def topic_records(files: DataFrame) -> Contents:
    """Return the latest text per document and the latest gold list per topic, with the source file's ``version``."""
    version_sql = "struct(modified_at, file_path) AS version"
    topics = files.selectExpr(
        version_sql, "posexplode(topics) AS (place, topic_id, topic)"
    )
    latest_version = F.max("version")
    latest_keyphrases = F.expr(
        "max_by(nvl(topic.keyphrases, array()), struct(version, place)) AS keyphrases"
    )
    gold = topics.groupBy(F.expr("topic_id AS document_id")).agg(
        latest_keyphrases, latest_version.alias("version")
    )
    texts = topics.selectExpr(
        "*", "posexplode(topic.documents) AS (entry, document_name, text)"
    ).dropna(subset="text")
    latest_text = F.expr("max_by(text, struct(version, place, entry)) AS text")
    return {
        layouts.TOPIC_DOCUMENTS: texts.groupBy("topic_id", "document_name").agg(
            latest_text, latest_version.alias("version")
        ),
        layouts.GOLD: gold.withColumn("dataset", F.lit(TOPIC_DATASET)),
    }


def _read_dataset_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return parse_files(
        read_table(spark, data_dir, "dataset_files", prefix=f"{FILE_KINDS[kind][0]}/")
    )


def _quarantine_unreadable(files: DataFrame, name: str) -> Contents:
    return {
        layouts.quarantine_layout(name, SCHEMAS["dataset_files"]): files.dropna(
            subset="reason"
        )
    }


def _load_document_files(
    spark: SparkSession, data_dir: str, *language_and_country: str
) -> Contents:
    files = _read_dataset_files(spark, data_dir, "document")
    return document_records(files, *language_and_country) | _quarantine_unreadable(
        files, "document_files"
    )


def ingest_document_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    language_code: str = Settings.language_code,
    country_code: str = RowFilter.country_code,
) -> DataFrame:
    """Ingest ``docs/STEM.txt`` files as document records with ingestion timestamp, language and country."""
    return Output(spark, output).publish(
        _load_document_files(spark, data_dir, language_code, country_code)
    )[0]


def _load_key_files(spark: SparkSession, data_dir: str) -> Contents:
    files = _read_dataset_files(spark, data_dir, "keys")
    return key_records(files) | _quarantine_unreadable(files, "key_files")


def ingest_key_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest ``keys/STEM.key`` files (one phrase per line) as gold records, keeping only multi-word phrases."""
    return (
        Output(spark, output)
        .publish(_load_key_files(spark, data_dir))[0]
        .drop("dataset")
    )


def _load_topic_files(spark: SparkSession, data_dir: str) -> Contents:
    files = materialize(_read_dataset_files(spark, data_dir, "topics"))
    return topic_records(files) | _quarantine_unreadable(files, "topic_files")


def ingest_topic_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten ``topics/NAME.json`` files into individual documents and one gold record per topic.

    Records are deduplicated across files, keeping the one from the most recently modified file.
    """
    documents, gold, _ = Output(spark, output).publish(
        _load_topic_files(spark, data_dir)
    )
    return join_skewed(
        documents,
        gold.selectExpr("document_id AS topic_id", "keyphrases"),
        ["topic_id"],
    )


def publish_combined(
    tables: Output, loader_outputs: Iterable[Contents], label: str | None = None
) -> None:
    """Union the loader outputs and publish them in one write per table, so no loader overwrites another's rows."""
    merged = {}
    for layout, rows in (
        pair for contents in loader_outputs for pair in contents.items()
    ):
        rows = tables[layout].conform(rows)
        merged[layout] = merged[layout].union(rows) if layout in merged else rows
    tables.publish(merged, label)


def ingest_all_formats(tables: Output, data_dir: str) -> None:
    """Ingest the datasets in all supported formats."""
    loaders = (
        _load_plain_tokens,
        _load_treebank_tokens,
        _load_articles,
        _load_document_files,
        _load_key_files,
        _load_topic_files,
    )
    publish_combined(
        tables,
        run_in_parallel(
            tables.spark,
            *(partial(loader, tables.spark, data_dir) for loader in loaders),
        ),
    )
