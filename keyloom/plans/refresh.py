"""Incrementally refresh corpora after objects are added, overwritten or deleted in the object store.

Change detection compares digests of the current texts with those the corpora were built from, which avoids shuffling
the text itself. The refresh persists its plan and then runs a regular build of the changed corpora.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig
from keyloom.models import Model
from keyloom.operators.groups import join_skewed
from keyloom.operators.manifests import OBJECT_PARTS, object_manifest
from keyloom.plans import builds
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.plans.extraction import ID_FOLDERS, tagged_keyphrases
from keyloom.plans.manifests import read_folder_documents
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.tables import Output
from keyloom.workspace import materialize_as_table

__all__ = ["refresh_changed_corpora"]

_CHANGE_COUNT_COLUMNS = ["added", "removed", "overwritten"]


def _compute_digests(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "corpus_id", "object_key", "unhex(sha2(text, 256)) AS digest"
    )


def _get_manifest_digests(tables: Output) -> DataFrame:
    """Return the manifest's text digests, recomputing them only if another job wrote the manifest last."""
    manifest = tables[layouts.MANIFEST]
    digests = tables[layouts.OBJECT_DIGESTS]
    if (label := manifest.last_label()) and label not in digests.labels():
        digests.write(
            _compute_digests(manifest.read()), label, replacing=digests.read()
        )
    return digests.read()


def _phrase_lists(
    keyphrases: DataFrame, corpora: DataFrame, output_col: str
) -> DataFrame:
    sorted_phrases = F.expr(
        "sort_array(collect_list(struct(phrase_rank, keyphrase))).keyphrase"
    ).alias(output_col)
    phrase_lists = (
        join_skewed(keyphrases, corpora.select(*CORPUS_KEYS), CORPUS_KEYS, "left_semi")
        .groupBy(*CORPUS_KEYS)
        .agg(sorted_phrases)
    )
    return corpora.join(phrase_lists, CORPUS_KEYS, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _find_changes(tables: Output, documents: DataFrame, recipe: str) -> DataFrame:
    """Find corpora with changed objects, an incomplete build or a different build recipe."""
    old = _get_manifest_digests(tables).toDF("corpus_id", "object_key", "old")
    new = _compute_digests(documents)
    counts = old.join(
        new.withColumnRenamed("digest", "new"), ["corpus_id", "object_key"], "full"
    ).groupBy(*CORPUS_KEYS)
    counts = counts.agg(
        F.expr("count_if(old IS NULL) AS added"),
        F.expr("count_if(new IS NULL) AS removed"),
        F.expr("count_if(old != new) AS overwritten"),
        F.expr("count(new) AS objects"),
    )
    is_built = (F.col("recipe") == recipe) & F.col("state").isin("READY", "FAILED")
    registry = (
        tables[layouts.REGISTRY]
        .read()
        .select("corpus_id", "recipe", is_built.alias("is_built"))
    )
    is_id_folder = f"nvl(startswith(recipe, '{ID_FOLDERS}_'), false) OR objects > 0"
    corpora = counts.join(registry, CORPUS_KEYS, "full").fillna(0).filter(is_id_folder)
    action = """CASE
        WHEN objects = 0 THEN 'dropped'
        WHEN added = objects AND removed = 0 THEN 'created'
        WHEN added + removed + overwritten > 0 OR is_built IS NOT TRUE THEN 'rebuilt'
    END AS action"""
    return materialize_as_table(
        corpora.selectExpr("corpus_id", action, *_CHANGE_COUNT_COLUMNS).dropna(
            subset="action"
        )
    )


def _rebuild(
    tables: Output, label: str, documents: DataFrame, job: JobConfig, model: Model
) -> None:
    changed = tables[layouts.REFRESHES].read_batch(label)
    build = builds.Build(tables, label, changed, covers_all=False)
    to_build = changed.filter("action != 'dropped'").select(*CORPUS_KEYS)
    manifest = build.stage(
        layouts.MANIFEST,
        lambda: object_manifest(
            join_skewed(documents, to_build, CORPUS_KEYS, "left_semi"), CORPUS_KEYS
        ),
    )
    build.stage(layouts.OBJECT_DIGESTS, lambda: _compute_digests(manifest))
    scores = build.scores(manifest, model, job.settings, OBJECT_PARTS)
    build.finish(
        lambda: tagged_keyphrases(scores, model, job.settings),
        removed=changed.filter("action = 'dropped'"),
    )


def refresh_corpora(
    tables: Output, documents: DataFrame, job: JobConfig, model: Model
) -> DataFrame:
    """Like ``refresh_changed_corpora``, but for a DataFrame of ``corpus_id``, ``object_key`` and ``text``."""
    recipe = job.recipe(ID_FOLDERS, model.fingerprint)
    refreshes = tables[layouts.REFRESHES]
    label = builds.find_unfinished_build(tables) or ""
    if not label.startswith(f"refresh-{recipe}-"):
        label = f"refresh-{recipe}-{uuid.uuid4().hex}"
        changed = _find_changes(tables, documents, recipe)
        if not changed.isEmpty():
            refreshes.write(
                _phrase_lists(
                    tables[layouts.KEYPHRASES].read(), changed, "old_keyphrases"
                ),
                label,
            )
            state = "if(action = 'dropped', 'DELETED', 'CREATING') AS state"
            builds.start_build(
                tables,
                changed.selectExpr("corpus_id", "corpus_id AS corpus_name", state),
                label,
                recipe,
            )
    if label == builds.find_unfinished_build(tables):
        _rebuild(tables, label, documents, job, model)

    built = (
        tables[layouts.REGISTRY]
        .read()
        .filter(F.col("recipe") == recipe)
        .select(*CORPUS_KEYS)
    )
    corpora = (
        built.join(refreshes.read_batch(label), CORPUS_KEYS, "full")
        .fillna(0)
        .fillna("kept", "action")
    )
    return _phrase_lists(
        tables[layouts.KEYPHRASES].read(), corpora, "keyphrases"
    ).selectExpr(
        "corpus_id AS corpus",
        "action",
        *_CHANGE_COUNT_COLUMNS,
        "nvl(old_keyphrases, keyphrases) AS old_keyphrases",
        "keyphrases",
    )


def refresh_changed_corpora(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Reprocess only the ID folders whose objects changed since ``output`` was built, and report on every corpus.

    ``output`` comes from ``keyphrases_from_objects`` or an earlier refresh. The refreshed tables match a full rebuild.
    The report marks each corpus as ``created``, ``rebuilt``, ``kept`` or ``dropped``, counts its ``added``, ``removed``
    and ``overwritten`` objects, and lists its old and new keyphrases. Changing the config or model rebuilds all corpora.
    If a refresh is interrupted, the next run only completes it; new changes are detected by the run after that.
    """
    job = JobConfig().updated(config)
    model = read_model(spark, data_dir, model)
    return refresh_corpora(
        Output(spark, output),
        read_folder_documents(spark, data_dir, job.source_prefix),
        job,
        model,
    )
