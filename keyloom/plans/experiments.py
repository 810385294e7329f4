"""Experiments that extract keyphrases from labelled documents and evaluate them against gold phrases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.config import JobConfig, Settings, select_stages
from keyloom.functions.common import explode_literals, run_epoch
from keyloom.models import Model
from keyloom.operators import exact_match, rouge, selection
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.extraction import (
    corpus_keyphrases,
    score_corpora,
    document_keyphrases,
)
from keyloom.operators.manifests import OBJECT_PARTS, object_manifest
from keyloom.plans.builds import Build, build_corpora
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.plans.evaluation import (
    TAG_KEYS,
    dataset_metrics,
    read_folder_corpora,
    publish_metrics,
    tag_metrics,
    read_tagged_documents,
)
from keyloom.plans.extraction import build_documents, new_registry_items
from keyloom.plans.ingest import ingest_all_formats
from keyloom.plans.manifests import read_folder_documents
from keyloom.plans.serving import run_corpus_requests
from keyloom.session import run_in_parallel
from keyloom.sources import layouts, published
from keyloom.sources.inputs import read_model
from keyloom.sources.labels import gold_phrases, read_valid_keyphrases
from keyloom.sources.tables import Output
from keyloom.workspace import materialize

__all__ = [
    "evaluate_served_requests",
    "experiment_exact_match",
    "experiment_from_raw_datasets",
    "experiment_rouge_l",
    "tune_distance_threshold",
]

RAW_EXPERIMENT_STAGES = ("ingest", "extract", "evaluate")


def experiment_rouge_l(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract keyphrases per labelled document, group them by id folder, and score them with ROUGE-L.

    A rerun with the same ``output`` processes only failed or unfinished documents.
    """
    job = JobConfig().updated(config)
    documents = read_tagged_documents(
        spark, data_dir, job.source_prefix
    ).withColumnRenamed("object_key", "corpus_id")
    keyphrases = build_documents(
        Output(spark, output), documents, job, read_model(spark, data_dir, model)
    )
    matches = rouge.best_matches(keyphrases, gold_phrases(spark, data_dir), TAG_KEYS)
    return rouge.macro_metrics(
        read_folder_corpora(spark, data_dir, job.source_prefix), matches
    )


def experiment_exact_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Extract the keyphrases of every id folder, score them by exact match, and publish the metrics.

    A rerun with the same ``output`` processes only failed or unfinished corpora.
    """
    job = JobConfig().updated(config)
    tables = Output(spark, output)
    documents, model = read_folder_documents(
        spark, data_dir, job.source_prefix
    ), read_model(spark, data_dir, model)

    def extract_keyphrases(build: Build) -> DataFrame:
        manifest = object_manifest(build.own(documents), CORPUS_KEYS)
        keyphrases = corpus_keyphrases(
            manifest, CORPUS_KEYS, model, job.settings, OBJECT_PARTS
        )
        return keyphrases.withColumn("tag", F.col("corpus_id"))

    keyphrases = build_corpora(
        tables,
        new_registry_items(documents),
        extract_keyphrases,
        job.recipe("experiment", model.fingerprint),
    )
    counts = exact_match.count_hits(keyphrases, gold_phrases(spark, data_dir), TAG_KEYS)
    results = dataset_metrics(
        read_folder_corpora(spark, data_dir, job.source_prefix), counts
    )
    return publish_metrics(tables, results, "experiment", asdict(job.settings))


def tune_distance_threshold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    threshold_pcts: Sequence[int] = (10, 20, 30, 40, 50),
    model: Model | None = None,
) -> DataFrame:
    """Find each dataset's best cosine threshold by exact-match F1. Counts and linkage are computed only once."""
    job = JobConfig().updated(config)
    model = read_model(spark, data_dir, model)
    keys = [*TAG_KEYS, "threshold_pct"]
    manifest = object_manifest(
        read_tagged_documents(spark, data_dir, job.source_prefix), TAG_KEYS
    )
    scores = score_corpora(manifest, TAG_KEYS, model, job.settings, OBJECT_PARTS)
    keyphrases = materialize(
        BestPhrases.of(scores, TAG_KEYS, job.settings.top_k).keyphrases_at(
            model, threshold_pcts
        )
    )
    references, corpora = (
        df.withColumn("threshold_pct", explode_literals(threshold_pcts))
        for df in (
            gold_phrases(spark, data_dir),
            read_folder_corpora(spark, data_dir, job.source_prefix),
        )
    )
    counts = exact_match.count_hits(keyphrases, references, keys)
    results = dataset_metrics(corpora, counts, ["threshold_pct"])
    settings = {
        **asdict(job.settings),
        "metric": "cosine",
        "distance_threshold": F.expr("threshold_pct / 100"),
    }
    results = publish_metrics(
        Output(spark, output),
        results,
        F.expr("'threshold-' || threshold_pct"),
        settings,
    )
    f1_rank = F.row_number().over(
        Window.partitionBy("dataset").orderBy(F.desc("f1"), "threshold_pct")
    )
    return results.select(
        "dataset",
        "threshold_pct",
        "tp",
        "fp",
        "fn",
        "f1",
        (f1_rank == 1).alias("is_best"),
    )


def evaluate_served_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Serve all requests, export each finished corpus as a run in its tag's folder, and evaluate the exports per tag.

    Use ``evaluate_tags`` to run only the evaluation on the output of any job that writes keyphrases.
    """
    tables = Output(spark, output)
    accepted_requests = run_corpus_requests(
        spark, data_dir, tables.folder, model
    ).filter("state != 'REJECTED'")
    published.export_tag_folders(tables)
    metrics = tag_metrics(
        read_valid_keyphrases(spark, tables.folder), gold_phrases(spark, data_dir)
    )
    return (
        accepted_requests.groupBy(*TAG_KEYS)
        .agg(F.expr("count_if(state = 'READY') AS runs"))
        .join(metrics, TAG_KEYS, "left")
        .fillna(0)
    )


def _extract_loaded(tables: Output, model: Model, settings: Settings) -> None:
    """Extract keyphrases per topic and per standalone document, overwriting each tag's previous run."""
    standalone_docs = published.read_standalone_documents(tables)
    topic_docs = published.topic_documents(tables)
    keys = [*TAG_KEYS, "object_key"]
    document_results, topic_keyphrases = run_in_parallel(
        tables.spark,
        lambda: materialize(
            document_keyphrases(standalone_docs, keys, model, settings)
        ),
        lambda: corpus_keyphrases(
            object_manifest(topic_docs, TAG_KEYS),
            TAG_KEYS,
            model,
            settings,
            OBJECT_PARTS,
        ),
    )
    rows = selection.explode_keyphrases(document_results, TAG_KEYS).union(
        topic_keyphrases
    )
    corpora = published.read_document_tags(tables).selectExpr("tag AS corpus_id")
    errors = document_results.dropna(subset="error").selectExpr(
        "tag AS corpus_id", "'FAILED' AS state", "error AS reason"
    )
    keyphrases = rows.select("*", F.expr("tag AS corpus_id"), run_epoch())
    tables.publish(
        {layouts.KEYPHRASES: keyphrases, layouts.FAILURES: errors}, replacing=corpora
    )
    published.export_tag_folders(tables)


def experiment_from_raw_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    stage: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Ingest every labelled dataset, extract its keyphrases, and publish its metrics.

    A corpus is an id with at least one document. The ``ingest``, ``extract`` and ``evaluate`` stages share data
    through ``output``. Set ``stage`` to run a single stage, in which case the first two return only dataset sizes.
    """
    settings = JobConfig().updated(config).settings
    tables = Output(spark, output)
    stages = select_stages(RAW_EXPERIMENT_STAGES, stage)
    if "ingest" in stages:
        ingest_all_formats(tables, data_dir)
    tables.require(layouts.DOCUMENTS)
    if "extract" in stages:
        _extract_loaded(tables, read_model(spark, data_dir, model), settings)
    documents = published.read_document_tags(tables)
    corpora = documents.groupBy("dataset", *TAG_KEYS).count()
    document_count = F.sum("count").alias("documents")
    if "evaluate" not in stages:
        return corpora.groupBy("dataset").agg(
            F.count("*").alias("corpora"), document_count
        )

    references = published.read_gold_lists(tables).select(
        "*", F.posexplode("keyphrases").alias("position", "gold_phrase")
    )
    metrics = tag_metrics(
        read_valid_keyphrases(spark, tables.folder), references.drop("keyphrases")
    )
    corpora = materialize(corpora.join(metrics, TAG_KEYS, "left").fillna(0))
    dataset_stats = corpora.groupBy("dataset").agg(
        document_count, F.avg("rouge_l").alias("rouge_l")
    )
    results = exact_match.micro_metrics(corpora, ["dataset"]).join(
        dataset_stats, "dataset"
    )
    results = publish_metrics(
        tables, results, "raw datasets", asdict(settings), layouts.EXPERIMENT_METRICS
    )
    metric_columns = "tp", "fp", "fn", "precision", "recall", "f1", "f2", "rouge_l"
    return results.select("dataset", "corpora", "documents", *metric_columns)
