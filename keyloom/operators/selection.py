"""Select keyphrases from scored n-grams by clustering the top phrases and picking one representative per cluster.

Only the ``top_k`` phrases of a corpus reach this stage, regardless of its size. They are collected into one row
with a ranked ``phrases`` array of ``struct<ngram, score>``, and many such rows are clustered per batch. Lists that
are too long for this are split off by ``best_phrases``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings, setting_columns
from keyloom.functions import arrow, graphs
from keyloom.functions.common import DECIMALS
from keyloom.functions.phrases import drop_contained_phrases
from keyloom.functions.vectors import distances, similarities
from keyloom.models.base import LoadedModel, Model, ModelStep
from keyloom.operators.groups import top_per_group

CLUSTER_TOLERANCE, CLUSTER_STEPS = 1e-6, 100
_LIMIT_TOLERANCE, _LIMIT_STEPS = 1e-15, 250

_MEMBER_COLUMNS = {
    "cluster_id": "int",
    "cluster_size": "int",
    "pagerank": "double",
    "is_representative": "boolean",
}


def top_phrases(scores: DataFrame, keys: list[str], top_k: int) -> DataFrame:
    """Return each corpus's ``top_k`` n-grams with their ``phrase_rank``. Invalid n-grams (null score) rank first."""
    return top_per_group(
        scores,
        keys,
        [F.desc_nulls_first("score"), "ngram", "ngram_len"],
        top_k,
        "phrase_rank",
    )


def collect_phrase_lists(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """Collect ranked rows into one ``phrases`` list per corpus, dropping corpora with a null score."""
    sorted_phrases = "sort_array(collect_list(struct(phrase_rank, struct(ngram, score) AS phrase))).phrase AS phrases"
    return (
        ranked.groupBy(*keys)
        .agg(F.expr(sorted_phrases))
        .filter("phrases[0].score IS NOT NULL")
    )


def phrase_lists(scores: DataFrame, keys: list[str], top_k: int) -> DataFrame:
    """Return one row of top ``phrases`` per corpus, dropping corpora with an invalid n-gram (null score)."""
    return collect_phrase_lists(top_phrases(scores, keys, top_k), keys)


class _PaddedBatch(NamedTuple):
    """A batch of phrase lists of similar length, with vectors and scores padded to the longest list."""

    rows: pa.RecordBatch
    present: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray


def _iter_padded_batches(
    batch: pa.RecordBatch, loaded_model: LoadedModel
) -> Iterator[_PaddedBatch]:
    sizes = arrow.list_sizes(batch["phrases"])
    remaining = np.argsort(-sizes)
    widths = np.maximum(sizes, 1)
    while len(remaining):
        width = widths[remaining[0]]
        batch_size = max(
            1,
            min(
                graphs.MATRIX_CELLS // width**2,
                np.count_nonzero(widths[remaining] * 2 > width),
            ),
        )
        selected = remaining[:batch_size]
        remaining = remaining[batch_size:]
        rows = batch.take(selected)
        present = np.arange(width) < sizes[selected, None]
        phrases = rows["phrases"].flatten()
        embeddings = loaded_model.encode(phrases.field("ngram"))
        vectors = np.zeros((*present.shape, embeddings.shape[1]))
        scores = np.zeros(present.shape)
        vectors[present], scores[present] = (
            embeddings,
            phrases.field("score").to_numpy(),
        )
        yield _PaddedBatch(rows, present, vectors, scores)


def _map_lists(
    lists: DataFrame,
    model: Model,
    step: ModelStep,
    passthrough_columns: list[str],
    new_fields: list[str],
) -> DataFrame:
    schema = arrow.extend_schema(lists, passthrough_columns, ", ".join(new_fields))
    return model.map_batches(lists, F.concat_ws(" ", "phrases.ngram"), step, schema)


def _compute_member_columns(
    padded: _PaddedBatch, labels: np.ndarray
) -> dict[str, pa.Array]:
    """Compute each phrase's cluster and its PageRank within it. Clusters of equal size are processed together."""
    cluster_ids = (labels + np.arange(len(labels))[:, None] * labels.shape[1]).ravel()
    sizes = np.bincount(cluster_ids)[cluster_ids]
    by_cluster = np.argsort(cluster_ids, kind="stable")
    vectors = padded.vectors.reshape(len(cluster_ids), -1)
    scores = padded.scores.ravel()
    pageranks = np.ones(len(cluster_ids))
    is_representative = np.ones(len(cluster_ids), bool)
    for size in np.unique(sizes[sizes > 1]):
        members = by_cluster[sizes[by_cluster] == size].reshape(-1, size)
        pageranks[members] = graphs.pagerank(
            vectors[members], scores[members], CLUSTER_TOLERANCE, CLUSTER_STEPS
        )
        is_representative[members] = (
            np.arange(size) == pageranks[members].round(DECIMALS).argmax(1)[:, None]
        )
    columns = zip(
        _MEMBER_COLUMNS,
        (
            labels.ravel().astype(np.int32) + 1,
            sizes.astype(np.int32),
            pageranks,
            is_representative,
        ),
    )
    return {
        name: arrow.nest(values[padded.present.ravel()], padded.present.sum(1))
        for name, values in columns
    }


def cluster_lists(
    lists: DataFrame,
    keys: list[str],
    model: Model,
    settings: Settings | None,
    thresholds: Sequence[float] = (),
) -> DataFrame:
    """Cluster each list by average linkage, and rank the phrases within each cluster.

    Returns ``keys``, ``phrases``, ``distance_threshold`` and these arrays, aligned with ``phrases``:
    ``cluster_id`` (the best rank in the cluster), ``cluster_size``, ``pagerank`` and ``is_representative``.
    Multiple ``thresholds`` produce one row each from a single linkage. If ``settings`` is None, ``metric``
    and ``distance_threshold`` are read from each input row.
    """
    metric, threshold = setting_columns(settings, "metric", "distance_threshold")
    thresholds_column = (
        F.lit(list(thresholds)) if thresholds else F.array(threshold)
    ).cast("array<double>")
    passthrough_columns = [*keys, "phrases"]

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        metrics = batch["_metric"].to_numpy(zero_copy_only=False)
        for metric_name in sorted(set(metrics)):
            for padded in _iter_padded_batches(
                batch.filter(metrics == metric_name), loaded_model
            ):
                threshold_matrix = arrow.to_matrix(padded.rows["_cuts"])
                tree = graphs.average_linkage(
                    padded.vectors,
                    metric_name,
                    padded.present.sum(1),
                    threshold_matrix.max(1),
                )
                for row_thresholds in threshold_matrix.T:
                    member_columns = _compute_member_columns(
                        padded, graphs.cut_tree(*tree, row_thresholds)
                    )
                    yield arrow.extend_batch(
                        padded.rows,
                        passthrough_columns,
                        None,
                        distance_threshold=row_thresholds,
                        **member_columns,
                    )

    new_fields = [
        "distance_threshold double",
        *(f"{name} array<{data_type}>" for name, data_type in _MEMBER_COLUMNS.items()),
    ]
    return _map_lists(
        lists.select(
            *passthrough_columns,
            metric.alias("_metric"),
            thresholds_column.alias("_cuts"),
        ),
        model,
        process_batch,
        passthrough_columns,
        new_fields,
    )


def explode_cluster_members(clustered: DataFrame, keys: list[str]) -> DataFrame:
    """Explode clustered lists into one row per phrase."""
    members = clustered.selectExpr("*", "posexplode(phrases.ngram) AS (index, ngram)")
    member_exprs = (f"{name}[index] AS {name}" for name in _MEMBER_COLUMNS)
    return members.selectExpr(*keys, "index + 1 AS phrase_rank", "ngram", *member_exprs)


def keyphrase_lists(clustered: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``clusters`` count and ``keyphrases``, the representatives not contained in a higher-ranked one."""
    representatives = "filter(phrases, (phrase, index) -> is_representative[index])"
    keyphrases = drop_contained_phrases(representatives, "ngram").alias("keyphrases")
    return clustered.select(
        *keys, F.expr(f"size({representatives}) AS clusters"), keyphrases
    )


def select_at_thresholds(
    lists: DataFrame, keys: list[str], model: Model, percentages: Sequence[int]
) -> DataFrame:
    """Return the keyphrase lists at several cosine distance thresholds, keyed by ``threshold_pct``."""
    clustered = cluster_lists(
        lists, keys, model, Settings(), [percentage / 100 for percentage in percentages]
    )
    clustered = clustered.withColumn(
        "threshold_pct", F.expr("int(rint(distance_threshold * 100))")
    )
    return keyphrase_lists(clustered, [*keys, "threshold_pct"])


def explode_keyphrases(lists: DataFrame, keys: list[str]) -> DataFrame:
    """Explode keyphrase lists into rows of ``phrase_rank``, ``keyphrase`` and ``score``."""
    # Use an outer explode: with an inner one, Spark would recompute every list just to check whether it is empty.
    exploded = lists.select(
        *keys, F.posexplode_outer("keyphrases").alias("index", "phrase")
    ).dropna(subset="index")
    return exploded.selectExpr(
        *keys, "index + 1 AS phrase_rank", "phrase.ngram AS keyphrase", "phrase.score"
    )


def keyphrase_forms(clustered: DataFrame, keys: list[str]) -> DataFrame:
    """Return a row of ``phrase_rank``, ``keyphrase`` and ``form`` for each phrase in a keyphrase's cluster."""
    passthrough_columns = [*keys, "phrases", "cluster_id"]
    keyphrases = explode_keyphrases(
        keyphrase_lists(clustered, passthrough_columns), passthrough_columns
    )
    keyphrases = keyphrases.withColumn(
        "own", F.expr("cluster_id[array_position(phrases.ngram, keyphrase) - 1]")
    )
    forms = "explode_outer(filter(phrases.ngram, (ngram, index) -> cluster_id[index] = own)) AS form"
    return keyphrases.selectExpr(*keys, "phrase_rank", "keyphrase", forms)


def pagerank_within_clusters(
    phrases: DataFrame, keys: list[str], model: Model
) -> DataFrame:
    """Return ``phrase_rank`` and ``pagerank`` per phrase. ``keys`` must identify a cluster that fits in one row."""

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        for padded in _iter_padded_batches(batch, loaded_model):
            labels = np.where(padded.present, 0, np.arange(padded.present.shape[1]))
            members, row_indices = arrow.unnest(padded.rows["phrases"])
            pageranks = _compute_member_columns(padded, labels)["pagerank"]
            columns = {
                "phrase_rank": members.field("phrase_rank"),
                "pagerank": pageranks.flatten(),
            }
            yield arrow.extend_batch(padded.rows, keys, row_indices, **columns)

    sorted_phrases = F.expr(
        "sort_array(collect_list(struct(phrase_rank, ngram, score))) AS phrases"
    )
    return _map_lists(
        phrases.groupBy(*keys).agg(sorted_phrases),
        model,
        process_batch,
        keys,
        ["phrase_rank int", "pagerank double"],
    )


def build_list_merge_trees(
    lists: DataFrame, keys: list[str], model: Model, settings: Settings
) -> DataFrame:
    """Build the full dendrogram of each list and return one row per phrase.

    Each row has ``phrase_rank``, ``ngram``, the ``parent_rank`` it was merged into, the ``merge_distance``, its
    ``branch_size`` before the merge, and ``preferred_term``, its cluster's representative at the configured threshold.
    """

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        for padded in _iter_padded_batches(batch, loaded_model):
            present = padded.present
            max_distances = np.full(len(padded.rows), np.inf)
            row_indices, positions = np.nonzero(present)
            parents, heights = graphs.average_linkage(
                padded.vectors, settings.metric, present.sum(1), max_distances
            )
            labels = graphs.cut_tree(
                parents, heights, np.full(len(parents), settings.distance_threshold)
            )
            representatives = np.flatnonzero(
                _compute_member_columns(padded, labels)["is_representative"].flatten()
            )
            representative_by_cluster = np.zeros(present.shape, int)
            ngrams = padded.rows["phrases"].flatten().field("ngram")
            representative_by_cluster[
                row_indices[representatives], labels[present][representatives]
            ] = representatives
            columns = {
                "phrase_rank": positions.astype(np.int32) + 1,
                "ngram": ngrams,
                "parent_rank": pa.array(
                    parents[present] + 1, pa.int32(), mask=positions == 0
                ),
                "merge_distance": pa.array(heights[present] + 0, mask=positions == 0),
                "branch_size": graphs.subtree_sizes(parents, present.astype(np.int32))[
                    present
                ],
                "preferred_term": ngrams.take(
                    representative_by_cluster[row_indices, labels[present]]
                ),
            }
            yield arrow.extend_batch(padded.rows, keys, row_indices, **columns)

    new_fields = "phrase_rank int, ngram string, parent_rank int, merge_distance double, branch_size int"
    return _map_lists(
        lists, model, process_batch, keys, [new_fields, "preferred_term string"]
    )


def compute_list_pagerank(lists: DataFrame, keys: list[str], model: Model) -> DataFrame:
    """Compute each phrase's ``pagerank`` in the similarity graph of its whole list, iterating to convergence."""

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        for rows, present, vectors, scores in _iter_padded_batches(batch, loaded_model):
            pageranks = graphs.pagerank(
                vectors,
                np.where(present, scores, -np.inf),
                _LIMIT_TOLERANCE,
                _LIMIT_STEPS,
            )
            row_indices, positions = np.nonzero(present)
            phrase_ranks = positions.astype(np.int32) + 1
            ngrams = rows["phrases"].flatten().field("ngram")
            yield arrow.extend_batch(
                rows,
                keys,
                row_indices,
                phrase_rank=phrase_ranks,
                ngram=ngrams,
                pagerank=pageranks[present],
            )

    return _map_lists(
        lists,
        model,
        process_batch,
        keys,
        ["phrase_rank int", "ngram string", "pagerank double"],
    )


def compute_list_distances(
    lists: DataFrame, keys: list[str], model: Model
) -> DataFrame:
    """Compute the upper triangle of each list's similarity and distance matrices. ``top_k`` bounds their size."""
    metrics = {
        f"{metric}_distance": metric for metric in ("cosine", "euclidean", "manhattan")
    }

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        for rows, present, vectors, _ in _iter_padded_batches(batch, loaded_model):
            pair_indices = np.nonzero(
                np.triu(present[:, :, None] & present[:, None, :], 1)
            )
            rank_a, rank_b = (
                positions.astype(np.int32) + 1 for positions in pair_indices[1:]
            )
            values = {"similarity": similarities(vectors)[pair_indices]}
            values.update(
                {
                    name: distances(vectors, metric)[pair_indices]
                    for name, metric in metrics.items()
                }
            )
            values = {
                name: column.round(DECIMALS) + 0.0 for name, column in values.items()
            }
            yield arrow.extend_batch(
                rows, keys, pair_indices[0], rank_a=rank_a, rank_b=rank_b, **values
            )

    new_fields = [
        "rank_a int",
        "rank_b int",
        "similarity double",
        *(f"{name} double" for name in metrics),
    ]
    return _map_lists(lists, model, process_batch, keys, new_fields)
