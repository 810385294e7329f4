"""End-to-end jobs that extract keyphrases from documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.config import JobConfig, RowFilter, Settings
from keyloom.functions.keys import parent_folder
from keyloom.models import Model, WordListModel
from keyloom.models.snapshots import load_snapshots
from keyloom.operators import selection
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.extraction import corpus_keyphrases, document_keyphrases
from keyloom.operators.manifests import (
    OBJECT_PARTS,
    object_manifest,
    row_manifest,
    filter_source_rows,
)
from keyloom.plans import manifests
from keyloom.plans.builds import Build, build_corpora, save_failures
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model, read_table
from keyloom.sources.tables import Output
from keyloom.workspace import materialize_as_table

__all__ = [
    "keyphrases_by_folder",
    "keyphrases_by_locale",
    "keyphrases_by_month",
    "keyphrases_from_objects",
    "keyphrases_from_table",
    "keyphrases_per_document",
    "keyphrases_with_pretrained_models",
]

# Trend analysis covers January to June 2025 unless the config overrides the range.
DEFAULT_TREND_CONFIG = JobConfig(rows=RowFilter(start=1735689600, end=1751328000))

# Corpus kind that identifies id folders in registry recipes.
ID_FOLDERS = "ids"

_KEYPHRASE_COLUMNS = ["phrase_rank", "keyphrase", "score"]


def new_registry_items(documents: DataFrame) -> DataFrame:
    """Return a registry item in the CREATING state for each corpus in ``documents``."""
    return (
        documents.select("corpus_id")
        .distinct()
        .selectExpr("*", "corpus_id AS corpus_name", "'CREATING' AS state")
    )


def tagged_keyphrases(scores: DataFrame, model: Model, settings: Settings) -> DataFrame:
    """Select the keyphrases of each scored corpus, using the corpus id as ``tag``."""
    keyphrases = BestPhrases.of(scores, CORPUS_KEYS, settings.top_k).keyphrases(
        model, settings
    )
    return keyphrases.withColumn("tag", F.col("corpus_id"))


def _build_in_stages(
    tables: Output,
    kind: str,
    documents: DataFrame,
    build_manifest: Callable[[DataFrame, list[str]], DataFrame],
    job: JobConfig,
    load_model: Callable[[], Model],
    parts: Sequence[int] | None = None,
) -> DataFrame:
    # The first build processes all documents, so its manifest can be built while the model loads.
    is_first_build = not tables[layouts.REGISTRY].labels()
    model, full_manifest = run_in_parallel(
        tables.spark,
        load_model,
        lambda: build_manifest(documents, CORPUS_KEYS) if is_first_build else None,
    )

    def extract_keyphrases(build: Build) -> DataFrame:
        manifest = build.stage(
            layouts.MANIFEST,
            lambda: (
                full_manifest
                if is_first_build
                else build_manifest(build.own(documents), CORPUS_KEYS)
            ),
        )
        scores = build.scores(manifest, model, job.settings, parts)
        return tagged_keyphrases(scores, model, job.settings)

    keyphrases = build_corpora(
        tables,
        new_registry_items(documents),
        extract_keyphrases,
        job.recipe(kind, model.fingerprint),
    )
    return keyphrases.select("tag", *_KEYPHRASE_COLUMNS)


def keyphrases_from_objects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Build a corpus from each id folder of text objects and extract its ranked keyphrases.

    Publishes the manifest, the frequency, contribution and score tables, the keyphrases and the registry.
    A rerun with the same ``output`` and ``config`` builds only the corpora that aren't READY yet.
    """
    job = JobConfig().updated(config)
    load_model = partial(read_model, spark, data_dir, model)
    tables = Output(spark, output)
    documents = manifests.read_folder_documents(spark, data_dir, job.source_prefix)
    return _build_in_stages(
        tables, ID_FOLDERS, documents, object_manifest, job, load_model, OBJECT_PARTS
    )


def keyphrases_with_pretrained_models(
    spark: SparkSession,
    data_dir: str,
    snapshots: str,
    output: str | None = None,
    config: str | None = None,
) -> DataFrame:
    """Run ``keyphrases_from_objects`` with the neural encoder and tagger stored in ``snapshots``."""
    model = load_snapshots(
        spark, snapshots, JobConfig().updated(config).settings.language_code
    )
    return keyphrases_from_objects(spark, data_dir, output, config, model)


def keyphrases_by_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract keyphrases like ``keyphrases_from_objects`` from any store layout, with one corpus per parent folder."""
    job = JobConfig().updated(config)
    load_model = partial(read_model, spark, data_dir, model)
    objects = manifests.read_text_objects(spark, data_dir, job.source_prefix).filter(
        "text IS NOT NULL"
    )
    documents = objects.select(
        parent_folder("object_key").alias("corpus_id"), "object_key", "text"
    )
    return _build_in_stages(
        Output(spark, output),
        "folders",
        documents,
        object_manifest,
        job,
        load_model,
        OBJECT_PARTS,
    )


def keyphrases_from_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract each feed's keyphrases from rows filtered by time range, language and country.

    Publishes its output and resumes on rerun like ``keyphrases_from_objects``.
    """
    job = manifests.DEFAULT_TABLE_CONFIG.updated(config)
    load_model = partial(read_model, spark, data_dir, model)
    documents = manifests.select_feed_documents(
        read_table(spark, data_dir, "source_texts"), job
    )
    return _build_in_stages(
        Output(spark, output), "feeds", documents, row_manifest, job, load_model
    )


def build_documents(
    tables: Output, documents: DataFrame, job: JobConfig, model: Model
) -> DataFrame:
    """Extract keyphrases per document (``corpus_id``, ``tag``, ``text``), and record the documents that yield none."""
    keys = ["corpus_id", "tag"]

    def extract_keyphrases(build: Build) -> DataFrame:
        document_results = document_keyphrases(
            build.own(documents), keys, model, job.settings
        )
        if job.settings.pos_pattern or not isinstance(model, WordListModel):
            document_results = materialize_as_table(document_results)
            build.note_errors(document_results.dropna(subset="error"))
        return selection.explode_keyphrases(document_results, keys)

    corpora = documents.selectExpr(
        "corpus_id", "tag AS corpus_name", "'CREATING' AS state"
    )
    keyphrases = build_corpora(
        tables, corpora, extract_keyphrases, job.recipe("documents", model.fingerprint)
    )
    save_failures(tables, corpora)
    return keyphrases


def keyphrases_per_document(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract and store the keyphrases of each text object, using the object key as the tag."""
    job = JobConfig().updated(config)
    objects = manifests.read_text_objects(spark, data_dir, job.source_prefix)
    documents = objects.selectExpr(
        "object_key AS corpus_id", "object_key AS tag", "text"
    )
    keyphrases = build_documents(
        Output(spark, output), documents, job, read_model(spark, data_dir, model)
    )
    return keyphrases.selectExpr("tag AS object_key", *_KEYPHRASE_COLUMNS)


def keyphrases_by_month(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract each feed's keyphrases per UTC month, and flag those absent from the previous month."""
    job = DEFAULT_TREND_CONFIG.updated(config)
    keys = ["feed", "month_start"]
    rows = filter_source_rows(
        read_table(spark, data_dir, "source_texts"),
        job.settings.language_code,
        job.rows,
    )
    month_start_sql = "trunc(date_from_unix_date(int(floor(timestamp_ms / 86400000))), 'month') AS month_start"
    manifest = row_manifest(
        rows.selectExpr("feed", month_start_sql, "file_id", "doc_id", "text"), keys
    )
    phrases = corpus_keyphrases(
        manifest, keys, read_model(spark, data_dir, model), job.settings
    )
    # There is at most one row per feed, keyphrase and month, so the window partitions are small.
    last_seen = F.lag("month_start").over(
        Window.partitionBy("feed", "keyphrase").orderBy("month_start")
    )
    return phrases.withColumn(
        "is_new", ~last_seen.eqNullSafe(F.add_months("month_start", -1))
    )


def keyphrases_by_locale(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract keyphrases per language and country across all feeds and dates, forming a few very large corpora."""
    settings = JobConfig().updated(config).settings
    keys = ["language_code", "country_code"]
    rows = read_table(spark, data_dir, "source_texts").select(
        *keys, "file_id", "doc_id", "text"
    )
    rows = rows.filter(
        "text IS NOT NULL AND length(language_code) = 2 AND length(country_code) IN (0, 2)"
    )
    return corpus_keyphrases(
        row_manifest(rows, keys), keys, read_model(spark, data_dir, model), settings
    )
