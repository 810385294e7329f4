"""Corpus thesaurus: a dendrogram of all scored phrases that can be cut at any distance threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig
from keyloom.models import Model
from keyloom.operators.best_phrases import ALL_PHRASES, with_clusters
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.plans.selection import read_archived_phrases
from keyloom.sources import layouts
from keyloom.sources.tables import Output

__all__ = ["build_phrase_hierarchy", "cut_phrase_hierarchy"]

# Looser than the near-synonym threshold, so that clusters group phrases by topic.
DEFAULT_CUT_THRESHOLD = 0.5


def build_phrase_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Build an average-linkage tree of each corpus's scored phrases and assign each phrase a preferred term.

    A cluster is identified by its best ``phrase_rank``. When two clusters merge, the worse-ranked of their identifying
    phrases records the other as ``parent_rank``, the mean distance between the clusters as ``merge_distance``, and its
    own cluster's size before the merge as ``branch_size``. Rank 1 is the root. ``preferred_term`` is the
    representative of the phrase's cluster at the configured threshold.
    """
    settings = JobConfig().updated(config).settings
    phrases, model = read_archived_phrases(spark, data_dir, ALL_PHRASES, model)
    return Output(spark, output)[layouts.PHRASE_TREES].write(
        phrases.trees(model, settings)
    )


def cut_phrase_hierarchy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_CUT_THRESHOLD,
    corpus_id: str | None = None,
) -> DataFrame:
    """Cut the stored trees of one or all corpora into flat clusters at ``threshold``, without reclustering.

    If ``output`` has no trees yet, they are built first.
    """
    tables = Output(spark, output)
    trees = tables[layouts.PHRASE_TREES]
    if not trees.labels():
        build_phrase_hierarchy(spark, data_dir, tables.folder)
    phrases = trees.read() if corpus_id is None else trees.lookup(corpus_id)
    phrases = phrases.selectExpr("*", "phrase_rank AS member", "parent_rank AS parent")
    clustered = with_clusters(
        phrases, phrases.filter(F.col("merge_distance") < threshold), CORPUS_KEYS
    )
    return clustered.select(
        "corpus_id", "phrase_rank", "ngram", "cluster_id", "cluster_size"
    )
