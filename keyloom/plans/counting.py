"""Jobs that compute, aggregate, inspect and score n-gram frequencies and contributions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig, Settings
from keyloom.functions.common import explode_literals
from keyloom.models import Model
from keyloom.operators import metrics, scoring
from keyloom.operators.candidates import extract_document_ngrams
from keyloom.operators.groups import join_skewed, top_per_group
from keyloom.operators.manifests import OBJECT_PARTS, object_manifest
from keyloom.plans import ledger
from keyloom.plans.manifests import read_folder_documents
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model, read_table
from keyloom.sources.tables import Output
from keyloom.workspace import materialize, materialize_as_table

__all__ = [
    "check_ngram_integrity",
    "compute_ngram_metrics",
    "map_ngram_partials",
    "merge_ngram_partials",
    "most_frequent_ngrams",
    "ngram_length_profile",
    "phrase_scores_document_scope",
    "reduce_ngram_partials",
    "score_phrases",
]

CORPUS_KEYS = ["corpus_id"]

# Default cutoff between the initial and incremental loads: 2025-04-01 00:00 UTC, in epoch seconds.
DEFAULT_CUTOFF = 1743465600

# An export holds at most 2^24 n-grams per corpus, split evenly across n-gram lengths.
DEFAULT_EXPORT_LIMIT = 2**24 // Settings.max_length


def _read_archived_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    partials = (
        read_table(spark, data_dir, f"{metric}_partials")
        for metric in ("freq", "contrib")
    )
    return metrics.sum_partials(metrics.union_partials(*partials), CORPUS_KEYS)


def read_archived_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute n-gram scores for the corpora in the partial files. Invalid n-grams get a null score."""
    return scoring.score_ngrams(
        materialize(_read_archived_totals(spark, data_dir)), CORPUS_KEYS
    )


def map_parts(
    tables: Output,
    manifest: DataFrame,
    part: int | None,
    model: Model,
    settings: Settings,
) -> DataFrame:
    """Publish the partials for one manifest part, or for all if ``part`` is None, replacing any existing ones."""
    parts = OBJECT_PARTS if part is None else [part]
    selected = manifest.filter(F.col("part").isin(*parts))
    partials = materialize(
        metrics.manifest_partials(selected, CORPUS_KEYS, model, settings)
    )
    outputs = {
        layouts.PARTIAL_FREQUENCIES: partials,
        layouts.PARTIAL_CONTRIBUTIONS: partials.dropna(subset="contrib"),
    }
    tables.publish(
        outputs,
        replacing=manifest.select("corpus_id", explode_literals(parts).alias("part")),
    )
    return partials


def map_ngram_partials(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    part: int | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Compute partial frequencies and contributions for each manifest part, to be aggregated later.

    ``part`` and the config's ``source_prefix`` select which parts to run; rerunning a part overwrites its output.
    """
    job = JobConfig().updated(config)
    tables = Output(spark, output)
    manifest = object_manifest(
        read_folder_documents(spark, data_dir, job.source_prefix), CORPUS_KEYS
    )
    partials = map_parts(
        tables, manifest, part, read_model(spark, data_dir, model), job.settings
    )
    return partials.selectExpr(
        "corpus_id AS corpus",
        "int(part) AS part_no",
        "ngram_len",
        "ngram",
        "freq",
        "contrib",
    )


def compute_ngram_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Compute the frequency and contribution tables for each corpus folder from its stored manifest."""
    job = JobConfig().updated(config)
    tables = Output(spark, output)
    documents = read_folder_documents(spark, data_dir, job.source_prefix)
    manifest, model = run_in_parallel(
        spark,
        lambda: tables[layouts.MANIFEST].write(object_manifest(documents, CORPUS_KEYS)),
        lambda: read_model(spark, data_dir, model),
    )
    totals = metrics.manifest_totals(
        manifest, CORPUS_KEYS, model, job.settings, OBJECT_PARTS
    )
    totals = tables[layouts.FREQUENCIES].write(totals, replacing=manifest)
    tables[layouts.CONTRIBUTIONS].write(
        totals.dropna(subset="ngram_contrib"), replacing=manifest
    )
    return totals.withColumnRenamed("corpus_id", "corpus")


def reduce_partials(
    tables: Output, data_dir: str, corpora: DataFrame | None = None
) -> list[DataFrame]:
    """Publish frequencies and contributions, replacing those of ``corpora`` (default: all corpora with partials)."""
    spark = tables.spark

    def quarantine(metric: str) -> None:
        partials = read_table(spark, data_dir, f"{metric}_partials")
        invalid = partials.filter(~metrics.is_valid_partial(metric).eqNullSafe(True))
        table = tables[
            layouts.quarantine_layout(
                f"{metric}_partials", ", ".join(map(" ".join, partials.dtypes))
            )
        ]
        table.write(
            invalid.withColumn(
                "reason", F.lit("no n-gram, no length or no positive value")
            )
        )

    def publish_totals() -> list[DataFrame]:
        totals = materialize(_read_archived_totals(spark, data_dir))
        frequencies = totals.dropna(subset="ngram_freq")
        contributions = totals.dropna(subset="ngram_contrib")
        outputs = {
            layouts.FREQUENCIES: frequencies,
            layouts.CONTRIBUTIONS: contributions,
        }
        return tables.publish(outputs, replacing=totals if corpora is None else corpora)

    return run_in_parallel(
        spark, publish_totals, lambda: quarantine("freq"), lambda: quarantine("contrib")
    )[0]


def reduce_ngram_partials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the partial files into one total per corpus and n-gram, and quarantine invalid rows."""
    frequencies, contributions = reduce_partials(Output(spark, output), data_dir)
    combined = frequencies.drop("ngram_contrib").unionByName(
        contributions, allowMissingColumns=True
    )
    return metrics.sum_totals(combined, CORPUS_KEYS)


def merge_ngram_partials(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally merge unprocessed partial files into the stored totals, including late-arriving files.

    A corrected file replaces its previous version, and archived files still count towards the totals.
    If ``output`` has no totals yet, the initial load uses the files written before ``since`` (epoch seconds).
    ``merge_action`` records how the latest increment changed each total.
    """
    tables = Output(spark, output)
    table = tables[layouts.MERGED_TOTALS]
    files = ledger.PartialFiles(tables, data_dir)
    if not table.labels():
        initial_files = files.deliveries.filter(
            f"written_at < timestamp_seconds({since})"
        )
        ledger.merge_increment(tables, files, initial_files, f"initial-{uuid.uuid4()}")
    ledger.merge_increment(tables, files, files.deliveries, f"increment-{uuid.uuid4()}")
    latest = [label for label in table.labels() if label.startswith("increment-")][-1:]
    action = F.when(F.col("increment").isin(latest), F.col("merge_action")).otherwise(
        "unchanged"
    )
    return table.read().withColumn("merge_action", action).drop("increment")


def ngram_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the n-grams with a frequency, their occurrences and the contributing n-grams per corpus and length."""
    by_length = _read_archived_totals(spark, data_dir).groupBy("corpus_id", "ngram_len")
    return by_length.agg(
        F.expr("count(ngram_freq) AS counted_ngrams"),
        F.expr("nvl(sum(ngram_freq), 0) AS occurrences"),
        F.expr("count(ngram_contrib) AS contributing_ngrams"),
    )


def most_frequent_ngrams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DEFAULT_EXPORT_LIMIT,
) -> DataFrame:
    """Export the top ``limit`` n-grams per corpus and length, ranked by descending frequency."""
    partials = read_table(spark, data_dir, "freq_partials").filter(
        metrics.is_valid_partial("freq")
    )
    totals = materialize(
        partials.groupBy("corpus_id", "ngram_len", "ngram").agg(
            F.sum("freq").alias("ngram_freq")
        )
    )
    ranked = top_per_group(
        totals,
        ["corpus_id", "ngram_len"],
        [F.desc("ngram_freq"), "ngram"],
        limit,
        "freq_rank",
    )
    return Output(spark, output)[layouts.MOST_FREQUENT].write(ranked)


def check_ngram_integrity(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report n-grams that have no frequency or are more frequent than one of their words. ``strict`` raises on any."""
    violations = scoring.integrity_problems(
        materialize(_read_archived_totals(spark, data_dir)), CORPUS_KEYS
    )
    if strict and (violation := violations.first()):
        location = f"corpus {violation.corpus_id}, n-gram {violation.ngram!r}, word {violation.word!r}"
        raise scoring.IntegrityError(f"{violation.problem}: {location}")
    return violations


def score_phrases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every contributing n-gram. Valid corpora are published, and the rest are reported as FAILED."""
    scores = materialize(read_archived_scores(spark, data_dir).drop("ngram_contrib"))
    invalid = (
        scores.filter("score IS NULL")
        .groupBy("corpus_id")
        .agg(F.expr("count(*) || ' faulty n-grams' AS reason"))
    )
    flagged = join_skewed(
        scores.filter("score IS NOT NULL"), invalid, CORPUS_KEYS, "left"
    )
    flagged = flagged.withColumn("corpus_ok", F.isnull("reason")).drop("reason")
    failures = invalid.withColumn("state", F.lit("FAILED"))
    outputs = {
        layouts.SCORE_LINES: flagged.filter("corpus_ok"),
        layouts.FAILURES: failures,
    }
    published, _ = Output(spark, output).publish(outputs, replacing=scores)
    return published.withColumn("corpus_ok", F.lit(True)).unionByName(
        flagged.filter("NOT corpus_ok")
    )


def phrase_scores_document_scope(
    spark: SparkSession,
    data_dir: str,
    config: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Score each corpus folder's phrases, weighting candidates per document.

    Unlike the default scores, these don't depend on document names or on how the manifest is split into parts.
    """
    job = JobConfig().updated(config)
    documents = read_folder_documents(spark, data_dir, job.source_prefix)
    model = read_model(spark, data_dir, model)
    ngrams = extract_document_ngrams(
        documents, ["corpus_id", "object_key"], model, job.settings, ["contribution"]
    )
    ngrams = ngrams.withColumn(
        "counts", F.expr("is_candidate AND contribution > 0")
    ).filter("ngram_len = 1 OR counts")
    totals = ngrams.groupBy("corpus_id", "ngram_len", "ngram").agg(
        F.expr("sum(occurrences) FILTER (WHERE counts) AS ngram_freq"),
        F.expr("sum(contribution) FILTER (WHERE counts) AS ngram_contrib"),
        F.expr("sum(occurrences) AS occurrences"),
    )
    scores = scoring.score_ngrams(
        materialize_as_table(totals), CORPUS_KEYS, word_freq="occurrences"
    )
    return scores.selectExpr(
        "corpus_id AS corpus", "ngram", "ngram_freq", "ngram_contrib", "score"
    )
