"""Build corpora in stages that can run separately and exchange data only through files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig, select_stages
from keyloom.functions.common import run_epoch
from keyloom.models import Model
from keyloom.operators import scoring
from keyloom.plans.counting import CORPUS_KEYS, map_parts, reduce_partials
from keyloom.plans.extraction import tagged_keyphrases
from keyloom.plans.manifests import manifest_from_objects
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.tables import Output

__all__ = ["build_corpora_in_stages"]

STAGES = ("manifest", "map", "reduce", "score", "select")

# Per-corpus aggregates to report for each stage's output table.
_REPORT_AGGREGATES = {
    layouts.MANIFEST: ["count(*) AS documents", "int(count(DISTINCT part)) AS parts"],
    layouts.PARTIAL_FREQUENCIES: ["count(*) AS partial_rows"],
    layouts.FREQUENCIES: ["count(*) AS ngrams", "sum(ngram_freq) AS total_freq"],
    layouts.CONTRIBUTIONS: ["sum(ngram_contrib) AS total_contrib"],
    layouts.SCORES: ["count(score) AS scored_ngrams"],
    layouts.KEYPHRASES: [
        "sort_array(collect_list(struct(phrase_rank, keyphrase))).keyphrase AS keyphrases"
    ],
}


def _build_report(tables: Output) -> DataFrame:
    report, *summaries = (
        tables[layout].read().groupBy(*CORPUS_KEYS).agg(*map(F.expr, exprs))
        for layout, exprs in _REPORT_AGGREGATES.items()
    )
    for summary in summaries:
        report = report.join(summary, CORPUS_KEYS, "left")
    report = report.fillna(0).withColumn(
        "keyphrases", F.coalesce("keyphrases", F.array())
    )
    return report.withColumnRenamed("corpus_id", "corpus")


def build_corpora_in_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    stage: str | None = None,
    part: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Build a corpus from each ID folder in five file-based stages, and summarize each stage's output per corpus.

    ``stage`` runs a single stage (manifest, map, reduce, score or select) on the existing data in ``output``.
    ``part`` maps only that part of each corpus, overwriting its previous partials. The resulting keyphrases match
    those of ``keyphrases_from_objects``.
    """
    job = JobConfig().updated(config)
    tables = Output(spark, output)
    stages = select_stages(STAGES, stage)
    if {"map", "select"}.intersection(stages):
        model = read_model(spark, data_dir, model)
    if "manifest" in stages:
        manifest_from_objects(spark, data_dir, tables.folder, job.source_prefix)
    manifest = tables.require(layouts.MANIFEST).read()
    if "map" in stages:
        map_parts(tables, manifest, part, model, job.settings)
    if "reduce" in stages:
        tables.require(layouts.PARTIAL_FREQUENCIES)
        reduce_partials(tables, tables.folder, manifest)
    if "score" in stages:
        scores = scoring.score_ngrams(
            tables.require(layouts.FREQUENCIES).read(), CORPUS_KEYS
        )
        tables[layouts.SCORES].write(scores, replacing=manifest)
    if "select" in stages:
        keyphrases = tagged_keyphrases(
            tables.require(layouts.SCORES).read(), model, job.settings
        )
        tables[layouts.KEYPHRASES].write(
            keyphrases.select("*", run_epoch()), replacing=manifest
        )
    return _build_report(tables)
