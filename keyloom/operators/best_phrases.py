"""Top-k phrases per corpus, for any k, and keyphrase selection from them.

A short list is collected into a single row and processed by ``selection``. A long list keeps one row per phrase, and
its clustering, ranking and filtering are distributed across tasks. Both code paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings, setting_columns
from keyloom.functions.common import DECIMALS, explode_literals
from keyloom.models import Model
from keyloom.operators import linkage, selection, walks
from keyloom.operators.encoding import with_vectors
from keyloom.operators.groups import (
    repartition_for_compute,
    window_group_limit,
    join_skewed,
    large_groups,
    split_groups,
    spread,
)
from keyloom.operators.substrings import drop_contained
from keyloom.workspace import materialize, materialize_as_table

# Maximum number of phrases from a list or cluster to collect into a single row.
MAX_LIST_PHRASES = 2000

ALL_PHRASES = 2**31 - 1

_CLUSTERING_SETTINGS = ("metric", "distance_threshold")


@dataclass(frozen=True)
class BestPhrases:
    """Short ``lists`` of ``phrases``, with longer lists as ``long_rows`` of ``phrase_rank``, ``ngram`` and ``score``.

    A corpus with a failed n-gram (null score) is excluded from both.
    """

    keys: list[str]
    lists: DataFrame
    long_rows: DataFrame | None = None

    @classmethod
    def of(cls, scores: DataFrame, keys: list[str], top_k: int) -> BestPhrases:
        if top_k <= MAX_LIST_PHRASES:
            return cls(keys, selection.phrase_lists(scores, keys, top_k))
        return cls._split(
            selection.top_phrases(materialize_as_table(scores), keys, top_k), keys, keys
        )

    @classmethod
    def at_sizes(
        cls, scores: DataFrame, keys: list[str], top_ks: Sequence[int]
    ) -> BestPhrases:
        """Build a list for each size in ``top_ks`` from a single ranking, with ``top_k`` as an additional key."""
        top_k_keys, max_k = [*keys, "top_k"], max(top_ks)
        if max_k <= MAX_LIST_PHRASES:
            lists = selection.phrase_lists(scores, keys, max_k).withColumn(
                "top_k", explode_literals(top_ks)
            )
            return cls(
                top_k_keys,
                repartition_for_compute(
                    lists.withColumn("phrases", F.slice("phrases", 1, "top_k")),
                    top_k_keys,
                ),
            )
        ranked = selection.top_phrases(
            materialize_as_table(scores), keys, max_k
        ).withColumn("top_k", explode_literals(top_ks))
        return cls._split(ranked.filter("phrase_rank <= top_k"), top_k_keys, top_k_keys)

    @classmethod
    def listed(cls, lists: DataFrame, keys: list[str], top_k: int) -> BestPhrases:
        """Build from rows that already hold up to ``top_k`` ranked ``phrases``. Only long lists are exploded."""
        if top_k <= MAX_LIST_PHRASES:
            return cls(keys, lists)
        lists = materialize_as_table(lists)
        is_long = F.size("phrases") > MAX_LIST_PHRASES
        long_rows = cls(keys, lists.filter(is_long)).rows()
        return cls(
            keys, lists.filter(~is_long), None if long_rows.isEmpty() else long_rows
        )

    @classmethod
    def requested(
        cls, scores: DataFrame, requests: DataFrame, keys: list[str]
    ) -> BestPhrases:
        """As many phrases as each request's ``top_k`` says, with its ``metric`` and ``distance_threshold``.

        Requests for more phrases than Spark thins out before a shuffle are ranked apart, so they don't slow the others.
        """
        requests = requests.select(*keys, "top_k", *_CLUSTERING_SETTINGS)
        is_long = F.col("top_k") > min(
            window_group_limit(scores.sparkSession), MAX_LIST_PHRASES
        )
        max_short_k, max_long_k = requests.agg(
            *(
                F.max(F.when(condition, F.col("top_k")))
                for condition in (~is_long, is_long)
            )
        ).first()
        lists = selection.phrase_lists(scores, keys, max_short_k or 1).join(
            requests.filter(~is_long), keys
        )
        lists = lists.withColumn("phrases", F.slice("phrases", 1, "top_k"))
        if max_long_k is None:
            return cls(keys, lists)
        ranked = selection.top_phrases(
            join_skewed(scores, requests.filter(is_long), keys), keys, max_long_k
        )
        ranked = ranked.filter("phrase_rank <= top_k")
        if max_long_k <= MAX_LIST_PHRASES:
            return cls(
                keys,
                lists.unionByName(
                    selection.collect_phrase_lists(ranked, requests.columns)
                ),
            )
        long_request_phrases = cls._split(ranked, keys, requests.columns)
        return replace(
            long_request_phrases, lists=lists.unionByName(long_request_phrases.lists)
        )

    @classmethod
    def _split(
        cls, ranked: DataFrame, keys: list[str], keep_columns: list[str]
    ) -> BestPhrases:
        ranked = materialize_as_table(
            ranked.select(*keep_columns, "phrase_rank", "ngram", "score")
        )
        ranked = join_skewed(
            ranked,
            ranked.filter("phrase_rank = 1 AND score IS NULL").select(*keys),
            keys,
            "left_anti",
        )
        oversized_groups = large_groups(ranked, keys, f"count(*) > {MAX_LIST_PHRASES}")
        short_rows, long_rows = (
            (ranked, None)
            if oversized_groups is None
            else split_groups(ranked, oversized_groups)
        )
        return cls(
            keys,
            selection.collect_phrase_lists(
                repartition_for_compute(short_rows, keys), keep_columns
            ),
            long_rows,
        )

    def materialized(self) -> BestPhrases:
        return replace(self, lists=materialize(self.lists))

    def _and_long(
        self,
        short_results: DataFrame,
        transform_long_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self.long_rows is None:
            return short_results
        return short_results.union(
            transform_long_rows(self.long_rows).select(*short_results.columns)
        )

    def rows(self) -> DataFrame:
        """Return one row per phrase with its ``phrase_rank``, ``ngram`` and ``score``."""
        phrases = self.lists.selectExpr(
            *self.keys, "posexplode(phrases) AS (index, phrase)"
        )
        return self._and_long(
            phrases.selectExpr(*self.keys, "index + 1 AS phrase_rank", "phrase.*"),
            lambda rows: rows,
        )

    def members(self, model: Model, settings: Settings) -> DataFrame:
        """Return phrases with ``cluster_id``, ``cluster_size``, per-cluster ``pagerank`` and ``is_representative``."""
        short_results = selection.explode_cluster_members(
            selection.cluster_lists(self.lists, self.keys, model, settings), self.keys
        )
        return self._and_long(
            short_results, lambda rows: _members(rows, self.keys, model, settings)
        )

    def keyphrases(self, model: Model, settings: Settings | None) -> DataFrame:
        """Return ``phrase_rank``, ``keyphrase`` and ``score`` for representatives not contained in a higher-ranked one.

        If ``settings`` is None, each corpus is clustered with the settings from its request.
        """
        keys = self.keys
        clustered = selection.cluster_lists(self.lists, self.keys, model, settings)
        short_results = selection.explode_keyphrases(
            selection.keyphrase_lists(clustered, keys), keys
        )
        return self._and_long(
            short_results,
            lambda rows: _select_keyphrases(
                _members(rows, keys, model, settings), keys
            ),
        )

    def keyphrase_lists(self, model: Model, settings: Settings) -> DataFrame:
        """Return one row per list with its ``keyphrases`` array and its number of ``clusters``."""
        keys = self.keys
        short_results = selection.keyphrase_lists(
            selection.cluster_lists(self.lists, keys, model, settings), keys
        )
        return self._and_long(
            short_results,
            lambda rows: _build_keyphrase_lists(
                _members(rows, keys, model, settings), keys
            ),
        )

    def keyphrases_at(self, model: Model, threshold_pcts: Sequence[int]) -> DataFrame:
        """Return keyphrases at each cosine threshold, keyed by ``threshold_pct``, computing the linkage only once."""
        keys = self.keys
        threshold_keys = [*self.keys, "threshold_pct"]
        short_results = selection.explode_keyphrases(
            selection.select_at_thresholds(self.lists, keys, model, threshold_pcts),
            threshold_keys,
        )
        return self._and_long(
            short_results,
            lambda rows: _select_keyphrases(
                _cluster_at_thresholds(rows, keys, model, threshold_pcts),
                threshold_keys,
            ),
        )

    def keyphrase_lists_at(
        self, model: Model, threshold_pcts: Sequence[int]
    ) -> DataFrame:
        """Return one row per list and threshold with its ``keyphrases`` array and its number of ``clusters``."""
        keys = self.keys
        threshold_keys = [*self.keys, "threshold_pct"]
        short_results = selection.select_at_thresholds(
            self.lists, keys, model, threshold_pcts
        )
        return self._and_long(
            short_results,
            lambda rows: _build_keyphrase_lists(
                _cluster_at_thresholds(rows, keys, model, threshold_pcts),
                threshold_keys,
            ),
        )

    def forms(self, model: Model, settings: Settings) -> DataFrame:
        """Return ``phrase_rank``, ``keyphrase`` and ``form``, with one row per phrase in the keyphrase's cluster."""
        keys = self.keys

        def transform_long_rows(rows: DataFrame) -> DataFrame:
            members = _members(rows, keys, model, settings)
            forms = members.selectExpr(
                *keys, "preferred_term AS keyphrase", "ngram AS form"
            )
            return join_skewed(
                forms, _select_keyphrases(members, keys), [*keys, "keyphrase"]
            )

        clustered = selection.cluster_lists(self.lists, keys, model, settings)
        return self._and_long(
            selection.keyphrase_forms(clustered, keys), transform_long_rows
        )

    def trees(self, model: Model, settings: Settings) -> DataFrame:
        """Return each phrase's position in its list's full merge tree, as in ``selection.build_list_merge_trees``."""
        keys = self.keys

        def transform_long_rows(rows: DataFrame) -> DataFrame:
            phrases = _encoded(rows, keys, model, settings)
            merges = linkage.build_merge_tree(
                phrases.withColumn("distance_threshold", F.lit(float("inf"))), keys
            )
            cluster_merges = merges.filter(
                F.col("distance") < settings.distance_threshold
            )
            nodes = _rank_cluster_members(phrases, cluster_merges, keys, model).join(
                merges, [*keys, "member"], "left"
            )
            roots = phrases.groupBy(*keys).count().withColumn("member", F.lit(1))
            nodes = nodes.join(roots, [*keys, "member"], "left")
            nodes = nodes.withColumnsRenamed(
                {"parent": "parent_rank", "distance": "merge_distance"}
            )
            return nodes.withColumn(
                "branch_size", F.expr("int(nvl(branch_size, count))")
            )

        return self._and_long(
            selection.build_list_merge_trees(self.lists, keys, model, settings),
            transform_long_rows,
        )

    def centralities(self, model: Model) -> DataFrame:
        """Compute each phrase's ``pagerank`` in the similarity graph of its whole list, iterating to convergence."""

        def transform_long_rows(rows: DataFrame) -> DataFrame:
            nodes = _assign_node_ids(
                _encoded(rows, self.keys, model, Settings()), self.keys
            )
            with walks.SimilarityGraph(
                nodes.withColumnRenamed("group", "clique")
            ) as graph:
                return nodes.join(walks.stationary_ranks(graph, nodes), "node")

        return self._and_long(
            selection.compute_list_pagerank(
                repartition_for_compute(self.lists, self.keys), self.keys, model
            ),
            transform_long_rows,
        )


def _encoded(
    rows: DataFrame, keys: list[str], model: Model, settings: Settings | None
) -> DataFrame:
    rows = spread(
        rows.select(
            *keys,
            "phrase_rank",
            "ngram",
            "score",
            *setting_columns(settings, *_CLUSTERING_SETTINGS),
        )
    )
    encoded = (
        with_vectors(rows, "ngram", model)
        .withColumnRenamed("unit_vector", "vector")
        .drop("known_words")
    )
    return materialize_as_table(encoded).withColumn("member", F.col("phrase_rank"))


def _assign_node_ids(phrases: DataFrame, group: list[str]) -> DataFrame:
    # Materialize the generated IDs so that they are stable across retries.
    nodes = phrases.withColumns(
        {"group": F.struct(*group), "node": F.monotonically_increasing_id()}
    )
    return materialize_as_table(nodes)


def with_clusters(phrases: DataFrame, merges: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to each ``member`` by applying the given subset of its tree's merges."""
    cluster_keys = [*keys, "cluster_id"]
    assignments = linkage.cut_tree(merges, keys).withColumnRenamed(
        "cluster", "cluster_id"
    )
    cluster_sizes = assignments.groupBy(*cluster_keys).agg(
        F.expr("int(count(*) + 1) AS cluster_size")
    )
    labelled = phrases.join(assignments, [*keys, "member"], "left")
    labelled = labelled.withColumn("cluster_id", F.coalesce("cluster_id", "member"))
    return join_skewed(labelled, cluster_sizes, cluster_keys, "left").fillna(
        1, "cluster_size"
    )


def _rank_cluster_members(
    phrases: DataFrame, merges: DataFrame, keys: list[str], model: Model
) -> DataFrame:
    """Return the ``BestPhrases.members`` columns, plus each cluster's representative n-gram as ``preferred_term``."""
    cluster_keys = [*keys, "cluster_id"]
    clustered = materialize_as_table(with_clusters(phrases, merges, keys))
    small_clusters = clustered.filter(f"cluster_size BETWEEN 2 AND {MAX_LIST_PHRASES}")
    ranks = selection.pagerank_within_clusters(
        small_clusters, cluster_keys, model
    ).drop("cluster_id")
    if not (
        large_clusters := clustered.filter(f"cluster_size > {MAX_LIST_PHRASES}")
    ).isEmpty():
        nodes = _assign_node_ids(large_clusters, cluster_keys)
        with walks.SimilarityGraph(nodes.withColumnRenamed("group", "clique")) as graph:
            node_ranks = walks.power_iteration(
                graph, nodes, selection.CLUSTER_TOLERANCE, selection.CLUSTER_STEPS
            )
        ranks = ranks.union(nodes.join(node_ranks, "node").select(*ranks.columns))
    ranked = (
        clustered.drop("vector")
        .join(ranks, [*keys, "phrase_rank"], "left")
        .fillna(1, "pagerank")
    )
    ranked = materialize_as_table(ranked)
    representative = F.expr(
        f"min(struct(-rint(pagerank * 1e{DECIMALS}), phrase_rank, ngram)) AS leader"
    )
    with_representative = join_skewed(
        ranked, ranked.groupBy(*cluster_keys).agg(representative), cluster_keys
    )
    is_representative = "leader.phrase_rank = phrase_rank AS is_representative"
    return with_representative.selectExpr(
        "*", is_representative, "leader.ngram AS preferred_term"
    )


def _members(
    rows: DataFrame, keys: list[str], model: Model, settings: Settings | None
) -> DataFrame:
    phrases = _encoded(rows, keys, model, settings)
    return _rank_cluster_members(
        phrases, linkage.build_merge_tree(phrases, keys), keys, model
    )


def _cluster_at_thresholds(
    rows: DataFrame, keys: list[str], model: Model, threshold_pcts: Sequence[int]
) -> DataFrame:
    phrases = _encoded(
        rows, keys, model, Settings(distance_threshold=max(threshold_pcts) / 100)
    )
    dfs = phrases, linkage.build_merge_tree(phrases, keys)
    phrases, merges = (
        df.withColumn("threshold_pct", explode_literals(threshold_pcts)) for df in dfs
    )
    return _rank_cluster_members(
        phrases,
        merges.filter("distance < threshold_pct / 100"),
        [*keys, "threshold_pct"],
        model,
    )


def _select_keyphrases(members: DataFrame, keys: list[str]) -> DataFrame:
    representatives = members.filter("is_representative").selectExpr(
        *keys, "ngram AS keyphrase", "score"
    )
    return drop_contained(materialize_as_table(representatives), keys)


def _build_keyphrase_lists(members: DataFrame, keys: list[str]) -> DataFrame:
    keyphrase_lists = selection.collect_phrase_lists(
        _select_keyphrases(members, keys).withColumnRenamed("keyphrase", "ngram"), keys
    )
    cluster_counts = members.groupBy(*keys).agg(
        F.expr("int(count_if(is_representative)) AS clusters")
    )
    return keyphrase_lists.withColumnRenamed("phrases", "keyphrases").join(
        cluster_counts, keys
    )
