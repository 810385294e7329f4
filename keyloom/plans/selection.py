"""Jobs that select keyphrases from archived corpus scores and expose the intermediate results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig, Settings
from keyloom.functions.common import run_epoch
from keyloom.models import Model
from keyloom.operators import selection
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.groups import repartition_for_compute
from keyloom.plans.counting import CORPUS_KEYS, read_archived_scores
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.tables import Output

__all__ = [
    "cluster_pagerank",
    "cluster_phrases",
    "cluster_phrases_by_metric",
    "corpus_phrase_pagerank",
    "keyphrase_parameter_sweep",
    "pairwise_phrase_distances",
    "select_keyphrases",
    "top_scored_phrases",
]

# Thresholds that cluster 32-dimensional unit vectors about as tightly as cosine distance 0.30.
DEFAULT_METRIC_THRESHOLDS = {"euclidean": 0.75, "manhattan": 3.5}


def _load_scores_and_model(
    spark: SparkSession, data_dir: str, model: Model | None
) -> list:
    return run_in_parallel(
        spark,
        lambda: read_archived_scores(spark, data_dir),
        lambda: read_model(spark, data_dir, model),
    )


def _load_top_phrase_lists(
    spark: SparkSession, data_dir: str, model: Model | None
) -> tuple[DataFrame, Model]:
    scores, model = _load_scores_and_model(spark, data_dir, model)
    return (
        selection.phrase_lists(
            scores.dropna(subset="score"), CORPUS_KEYS, Settings.top_k
        ),
        model,
    )


def read_archived_phrases(
    spark: SparkSession, data_dir: str, top_k: int, model: Model | None
) -> tuple[BestPhrases, Model]:
    """Return the top-scoring phrases of all corpora in the partial files, including invalid corpora, and the model."""
    scores, model = _load_scores_and_model(spark, data_dir, model)
    return BestPhrases.of(scores.dropna(subset="score"), CORPUS_KEYS, top_k), model


def top_scored_phrases(
    spark: SparkSession, data_dir: str, top_k: int = Settings.top_k
) -> DataFrame:
    """Return the ``top_k`` highest-scoring phrases of each corpus."""
    top_phrases = selection.top_phrases(
        read_archived_scores(spark, data_dir).dropna(subset="score"), CORPUS_KEYS, top_k
    )
    return top_phrases.select("corpus_id", "phrase_rank", "ngram", "score")


def pairwise_phrase_distances(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Compute pairwise similarity and distances for each corpus's top 100 phrases (at most 4950 rows per corpus)."""
    phrase_lists, model = _load_top_phrase_lists(spark, data_dir, model)
    return selection.compute_list_distances(
        repartition_for_compute(phrase_lists, CORPUS_KEYS), CORPUS_KEYS, model
    )


def _members(
    spark: SparkSession, data_dir: str, config: str | None, model: Model | None
) -> DataFrame:
    settings = JobConfig().updated(config).settings
    top_phrases, model = read_archived_phrases(spark, data_dir, settings.top_k, model)
    return top_phrases.members(model, settings)


def cluster_phrases(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Group each corpus's top phrases into clusters of near-synonyms using average linkage."""
    return _members(spark, data_dir, config, model).drop(
        "pagerank", "is_representative"
    )


def cluster_pagerank(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Rank the phrases in each cluster by personalized PageRank, and flag the cluster's representative."""
    return _members(spark, data_dir, config, model).drop("cluster_size")


def cluster_phrases_by_metric(
    spark: SparkSession,
    data_dir: str,
    thresholds: Mapping[str, float] | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Cluster each corpus's top phrases using several distance metrics, and list the members of every cluster."""
    keys = [*CORPUS_KEYS, "metric"]
    metric_thresholds = (thresholds or DEFAULT_METRIC_THRESHOLDS).items()
    configs = [
        Settings(metric=metric, distance_threshold=threshold)
        for metric, threshold in metric_thresholds
    ]
    threshold_map = F.create_map(
        *(
            F.lit(value)
            for cfg in configs
            for value in (cfg.metric, cfg.distance_threshold)
        )
    )
    phrase_lists, model = _load_top_phrase_lists(spark, data_dir, model)
    phrase_lists = repartition_for_compute(
        phrase_lists.select(
            "*", F.explode(threshold_map).alias("metric", "distance_threshold")
        ),
        keys,
    )
    clustered = selection.cluster_lists(phrase_lists, keys, model, None)
    members = (
        "filter(phrases.ngram, (ngram, index) -> cluster_id[index] = id) AS members"
    )
    clusters = clustered.selectExpr("*", "explode(array_distinct(cluster_id)) AS id")
    return clusters.selectExpr(*keys, "id AS cluster_id", members)


def corpus_phrase_pagerank(
    spark: SparkSession, data_dir: str, top_k: int = 1000, model: Model | None = None
) -> DataFrame:
    """Rank each corpus's top phrases by centrality in the corpus-wide similarity graph."""
    top_phrases, model = read_archived_phrases(spark, data_dir, top_k, model)
    return top_phrases.centralities(model)


def select_keyphrases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Select keyphrases for each valid corpus, and append them as a new run under its tag.

    The top phrases are clustered, each cluster is represented by its most central phrase, and
    representatives contained in a higher-ranked one are dropped.
    """
    settings = JobConfig().updated(config).settings
    tables = Output(spark, output)
    scores, model = _load_scores_and_model(spark, data_dir, model)
    top_phrases = BestPhrases.of(scores, CORPUS_KEYS, settings.top_k).materialized()
    run = (
        top_phrases.keyphrases(model, settings)
        .withColumnRenamed("corpus_id", "tag")
        .select("*", run_epoch())
    )
    written, _ = tables.publish(
        {layouts.KEYPHRASE_RUNS: run, layouts.TOP_PHRASES: top_phrases.rows()}
    )
    return written.selectExpr("tag AS corpus_id", "phrase_rank", "keyphrase", "score")


def keyphrase_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    top_ks: Sequence[int] = (100, 1000),
    threshold_pcts: Sequence[int] = (10, 30, 40),
    model: Model | None = None,
) -> DataFrame:
    """Select keyphrases for each combination of ``top_k`` and cosine threshold, computing scores only once."""
    scores, model = _load_scores_and_model(spark, data_dir, model)
    results = BestPhrases.at_sizes(scores, CORPUS_KEYS, top_ks).keyphrase_lists_at(
        model, threshold_pcts
    )
    return results.withColumn("keyphrases", F.col("keyphrases.ngram"))
