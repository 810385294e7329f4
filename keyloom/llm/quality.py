"""Document quality rules and host-level filtering based on document failure rates.

Implemented entirely in Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName, let
from keyloom.llm.batches import repartition_small_input
from keyloom.llm.words import WORD_PATTERN
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize_as_table

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8
QUALITY_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Bounds on the prior strength, expressed as a pseudo-count of documents per host.
MIN_PRIOR_STRENGTH = 2
MAX_PRIOR_STRENGTH = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents, counting failures against hosts, and rejecting hosts."""

    # Base rules: a document that violates either one is rejected.
    min_words: int = 20
    max_repeat_percent: int = 30
    # Code and tables also violate these rules, so they only affect the host's failure rate.
    max_symbols_per_100_words: int = 10
    max_dup_lines: int = 5
    max_mean_word_length: int = 15
    # Reject a host if its smoothed rate exceeds both this limit and the prior mean plus host_margin standard deviations.
    max_host_failure_rate: float = 0.5
    host_margin: float = 1.0


def url_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _repeated_window_starts(starts: Column, get_window) -> Column:
    """Filter ``starts`` to positions whose window also occurs at another position in ``starts``."""
    windows = F.transform(
        starts,
        lambda start: F.struct(get_window(start).alias("window"), start.alias("start")),
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.filter(sorted_windows, is_duplicate)["start"]

    return let(F.sort_array(windows), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be sorted in ascending order."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows. Candidates are found by hash, then verified by exact comparison."""

    def get_window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _repeated_window_starts(
            F.sequence(F.lit(1), F.size(hashes)), lambda start: F.get(hashes, start - 1)
        )
        covered_count = let(
            F.sort_array(_repeated_window_starts(candidate_starts, get_window)),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), covered_count
        ).otherwise(0)

    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, WINDOW_WORDS))
        )

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(
        F.size(words) > WINDOW_WORDS, let(hashes, count_from_hashes)
    ).otherwise(0)


def compute_quality_metrics(text: ColumnOrName) -> Column:
    """Return the text's ``QUALITY_METRICS`` as a struct of bigints. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda nonblank_lines: F.size(nonblank_lines)
                - F.size(F.array_distinct(nonblank_lines)),
            ),
            _count_repeated_words(words),
        ]
        return F.struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by beta-binomial method of moments.

    Requires ``documents`` and ``failures`` columns. Hosts are weighted equally so a large one can't dominate the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, MAX_PRIOR_STRENGTH
    # Variance not explained by sampling noise gives the within-host correlation, 1 / (strength + 1).
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def compute_host_failure_rates(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by non-null ``host`` into counts, ``host_failure_rate`` and ``host_rejected``."""
    count_exprs = F.count("*").alias("documents"), F.count_if("failed").alias(
        "failures"
    )
    hosts_df = materialize_as_table(
        outcomes.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    )
    prior_mean, prior_strength = fit_beta_prior(hosts_df)
    smoothed_rate = (F.col("failures") + prior_mean * prior_strength) / (
        F.col("documents") + prior_strength
    )
    stddev = F.sqrt(
        F.abs(smoothed_rate * (1 - smoothed_rate))
        / (F.col("documents") + prior_strength + 1)
    )
    # Round so that floating-point summation order in the prior cannot decide a tie.
    above_limit = F.round(smoothed_rate - rules.max_host_failure_rate, 9) > 0
    above_prior = (
        F.round(smoothed_rate - rules.host_margin * stddev - prior_mean, 9) > 0
    )
    return hosts_df.withColumns(
        {
            "host_failure_rate": F.round(smoothed_rate, 9),
            "host_rejected": above_limit & above_prior,
        }
    )


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    host: ColumnOrName,
    rules: QualityRules,
) -> DataFrame:
    host = (F.col(host) if isinstance(host, str) else host).cast("string").alias("host")
    # Use the inline generator so the metrics are evaluated once, however many columns reference them.
    metrics_df = repartition_small_input(documents).select(
        passthrough_col, host, F.inline(F.array(compute_quality_metrics("text")))
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    host_rule_failed = (
        (100 * F.col("n_symbols") > rules.max_symbols_per_100_words * word_count)
        | (F.col("n_dup_lines") > rules.max_dup_lines)
        | (F.col("word_chars") > rules.max_mean_word_length * word_count)
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "failed": base_failed | host_rule_failed}
    )


def evaluate_quality(
    documents: DataFrame,
    host: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``QUALITY_METRICS``, ``base_failed``, ``kept`` and ``host_failure_rate`` for each ``text``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` counts words in duplicate 8-word windows. Each host's failure rate is smoothed
    towards a beta prior fitted to all hosts, so a small host isn't rejected for a few failures. A document is kept if
    it passes the base rules and its host isn't rejected. Pass ``url_host("url")`` to derive hosts from URLs.

    Text is never truncated. Null, empty or blank text scores 0 on every metric and so fails the minimum word count.
    Documents with a null host use only the base rules and get a null rate. Values equal to a threshold pass. Duplicate
    rows and rows with null ids are each counted and returned. Other columns are ignored, and empty input produces
    empty output.
    """
    outcomes_df = materialize_as_table(
        _apply_quality_rules(documents, F.col("doc_id"), host, rules)
    )
    joined_df = join_skewed(
        outcomes_df, compute_host_failure_rates(outcomes_df, rules), ["host"], "left"
    )
    is_kept = F.expr("NOT base_failed AND host_rejected IS NOT TRUE AS kept")
    return joined_df.select(
        "doc_id", *QUALITY_METRICS, "base_failed", is_kept, "host_failure_rate"
    )


def drop_low_quality(
    documents: DataFrame,
    host: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving duplicates and all columns regardless of name.

    Rows that pass the base rules are materialized in the same pass that computes their metrics. They are then
    anti-joined against rejected hosts rather than a per-document list, so their text is only shuffled if the host
    list is too large to broadcast.
    """
    outcomes_df = _apply_quality_rules(
        documents, F.struct("*").alias("row"), host, rules
    )
    staged_df = materialize_as_table(
        outcomes_df.selectExpr("host", "failed", "if(base_failed, null, row) AS row")
    )
    rejected_hosts_df = materialize_as_table(
        compute_host_failure_rates(staged_df, rules)
        .filter("host_rejected")
        .select("host")
    )
    return join_skewed(
        staged_df.filter("row IS NOT NULL"), rejected_hosts_df, ["host"], "left_anti"
    ).select("row.*")
