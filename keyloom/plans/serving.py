"""Jobs that build corpora on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import JobConfig
from keyloom.models import Model
from keyloom.operators.best_phrases import BestPhrases
from keyloom.operators.groups import join_skewed, spread
from keyloom.operators.requests import parse_requests
from keyloom.plans.builds import Build, build_corpora
from keyloom.plans.counting import CORPUS_KEYS
from keyloom.plans.manifests import build_request_manifest
from keyloom.plans.registry import store_requests, retry_failed_corpora, save_retry_list
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model, read_table
from keyloom.sources.tables import Output
from keyloom.workspace import materialize

__all__ = ["rebuild_failed_corpora", "run_corpus_requests"]


def _serve(
    tables: Output, data_dir: str, raw: DataFrame, model: Model | None
) -> DataFrame:
    spark = tables.spark
    parsed, model = run_in_parallel(
        spark,
        lambda: materialize(parse_requests(raw)),
        lambda: read_model(spark, data_dir, model),
    )

    def extract_keyphrases(build: Build) -> DataFrame:
        pending = build.own(parsed.filter("state = 'CREATING'"))
        manifest = build.stage(
            layouts.MANIFEST, lambda: build_request_manifest(spark, data_dir, pending)
        )
        request_settings = pending.select(
            "corpus_id", "max_length", "pos_pattern", "language_code"
        )
        scores = build.scores(
            join_skewed(spread(manifest), request_settings, CORPUS_KEYS), model, None
        )
        keyphrases = BestPhrases.requested(scores, pending, CORPUS_KEYS).keyphrases(
            model, None
        )
        return keyphrases.join(pending.select("corpus_id", "tag"), CORPUS_KEYS)

    accepted = parsed.filter("state != 'REJECTED'").select(
        "corpus_id", "corpus_name", "state"
    )
    recipe = JobConfig().recipe("requested", model.fingerprint)
    keyphrases, _ = run_in_parallel(
        spark,
        lambda: build_corpora(
            tables, accepted, extract_keyphrases, recipe, retry_failed=False
        ),
        lambda: store_requests(tables, raw, parsed),
    )
    sorted_phrases = F.expr(
        "sort_array(collect_list(struct(phrase_rank, keyphrase))).keyphrase AS phrases"
    )
    states = (
        tables[layouts.REGISTRY]
        .read()
        .selectExpr("corpus_id", "replace(state, 'REMOVED', 'DELETED') AS reached")
    )
    results = parsed.join(states, CORPUS_KEYS, "left").join(
        keyphrases.groupBy(*CORPUS_KEYS).agg(sorted_phrases), CORPUS_KEYS, "left"
    )
    keyphrases_expr = "if(reached = 'READY', phrases, array()) AS keyphrases"
    return results.selectExpr(
        "corpus_id", "tag", "nvl(reached, state) AS state", keyphrases_expr
    )


def run_corpus_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Process all corpus requests in one run, each with its own source and settings.

    Settings are passed as columns, so the number of Spark jobs doesn't depend on the number of requests.
    A request that produces no results, or whose pattern or model call raises an exception, is marked FAILED
    without affecting the others. The failure reason is recorded in the registry.
    """
    return _serve(
        Output(spark, output),
        data_dir,
        read_table(spark, data_dir, "corpus_requests"),
        model,
    )


def rebuild_failed_corpora(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Rebuild each corpus on the retry list with its original settings, leaving only repeat failures on the list.

    Uses the retry list in ``output`` if one exists. Failed corpora are removed from the registry first. Each retry's
    ID is derived from the failed attempt's ID, so an interrupted run resumes on restart.
    """
    tables = Output(spark, output)
    if not tables[layouts.RETRY_LIST].labels():
        retry_failed_corpora(spark, data_dir, tables.folder)
    retries = (
        tables[layouts.RETRY_LIST]
        .read()
        .join(tables[layouts.RETRY_REQUESTS].read(), "corpus_name")
    )
    tombstone_exprs = (
        "'REMOVED' AS state",
        "current_timestamp() AS changed_at",
        "null AS recipe",
        "null AS build",
    )
    tables[layouts.REGISTRY].write(
        retries.filter("needs_delete").selectExpr("*", *tombstone_exprs)
    )

    attempts = retries.withColumn("corpus_id", F.expr("corpus_id || '-retry'"))
    raw = attempts.selectExpr("corpus_id", "current_timestamp() AS received_at", "body")
    results = materialize(_serve(tables, data_dir, raw, model))
    failed = attempts.join(results.filter("state = 'FAILED'"), CORPUS_KEYS, "left_semi")
    updated_counts = {name: F.col(name) + 1 for name in ("attempts", "failures")}
    save_retry_list(
        tables, failed.withColumns({**updated_counts, "needs_delete": F.lit(True)})
    )
    return results
