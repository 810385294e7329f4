"""Jobs that evaluate stored keyphrases against gold phrases and analyze false negatives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.functions.common import explode_literals, run_epoch
from keyloom.functions.keys import extract_dataset
from keyloom.functions.text import words
from keyloom.models import Model
from keyloom.operators import exact_match, lifecycle, metrics, rouge
from keyloom.operators.candidates import candidates
from keyloom.operators.groups import join_skewed, top_per_group
from keyloom.operators.manifests import object_manifest
from keyloom.operators.pairing import number_references, pair_with_references
from keyloom.operators.substrings import find_phrases
from keyloom.plans.manifests import read_folder_documents
from keyloom.plans.registry import read_histories
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.labels import (
    gold_phrases,
    read_invalid_gold,
    read_valid_keyphrases,
)
from keyloom.sources.tables import Layout, Output
from keyloom.workspace import materialize

__all__ = [
    "audit_dataset_store",
    "best_reference_matches",
    "candidate_gold_coverage",
    "corpus_hit_counts",
    "evaluate_at_cutoffs",
    "evaluate_exact_match",
    "evaluate_registered_corpora",
    "evaluate_registered_rouge_l",
    "evaluate_rouge_l",
    "evaluate_tags",
    "lookup_gold_frequencies",
    "missed_gold_phrases",
    "normalize_retrieved_phrases",
    "read_references",
    "rouge_l_pairs",
]

TAG_KEYS = ["tag"]


def read_tagged_documents(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    return read_folder_documents(spark, data_dir, prefix).withColumnRenamed(
        "corpus_id", "tag"
    )


def read_folder_corpora(
    spark: SparkSession, data_dir: str, prefix: str = ""
) -> DataFrame:
    """Return the ``tag`` and ``dataset`` of every id folder with at least one document."""
    return (
        read_tagged_documents(spark, data_dir, prefix)
        .select("tag")
        .distinct()
        .withColumn("dataset", extract_dataset("tag"))
    )


def _read_registered_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``tag`` and ``dataset`` of every registered corpus name of the form DATASET-ID."""
    names = lifecycle.current_items(read_histories(spark, data_dir)).selectExpr(
        "corpus_name AS tag"
    )
    return (
        names.filter("contains(tag, '-')")
        .distinct()
        .withColumn("dataset", extract_dataset("tag"))
    )


def _quarantine_gold(tables: Output, data_dir: str) -> None:
    tables[layouts.quarantine_layout("gold_objects")].write(
        read_invalid_gold(tables.spark, data_dir)
    )


def dataset_metrics(
    corpora: DataFrame, counts: DataFrame, variant_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute micro-averaged metrics by dataset and ``variant_columns``, ignoring tags not in ``corpora``."""
    return exact_match.micro_metrics(
        corpora.join(counts, [*TAG_KEYS, *variant_columns], "left"),
        ["dataset", *variant_columns],
    )


def tag_metrics(keyphrases: DataFrame, references: DataFrame) -> DataFrame:
    """Compute both list sizes, exact-match counts and mean ``rouge_l`` for every tag in either input."""
    paired = pair_with_references(
        keyphrases,
        references,
        TAG_KEYS,
        f"{exact_match.TOO_MANY_SEARCHES} OR {rouge.TOO_MANY_PAIRS}",
    )
    paired = paired.stored(TAG_KEYS)
    counts, matches = run_in_parallel(
        keyphrases.sparkSession,
        lambda: exact_match.count_hits(keyphrases, references, TAG_KEYS, paired),
        lambda: rouge.best_matches(keyphrases, references, TAG_KEYS, paired),
    )
    mean_scores = matches.groupBy(*TAG_KEYS).agg(F.avg("f_measure").alias("rouge_l"))
    return (
        paired.sizes(TAG_KEYS)
        .join(counts, TAG_KEYS)
        .join(mean_scores, TAG_KEYS, "left")
        .fillna(0.0, "rouge_l")
    )


def publish_metrics(
    tables: Output,
    results: DataFrame,
    variant: str | Column,
    settings: Mapping[str, object],
    layout: Layout = layouts.METRICS,
) -> DataFrame:
    """Write a JSON record for each row of ``results`` and return the rows, materialized to avoid recomputation."""
    results = materialize(results)
    settings_map = F.create_map(
        *(
            F.lit(value).cast("string")
            for setting in settings.items()
            for value in setting
        )
    )
    records = results.withColumns(
        {"variant": F.lit(variant), "settings": settings_map, "run_epoch": run_epoch()}
    )
    tables[layout].write(records)
    return results


def read_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the gold objects of every id folder into one ordered list, and quarantine the unreadable ones."""
    return run_in_parallel(
        spark,
        lambda: number_references(materialize(gold_phrases(spark, data_dir)), TAG_KEYS),
        lambda: _quarantine_gold(Output(spark, output), data_dir),
    )[0]


def audit_dataset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, gold phrases and keyphrases per corpus, and flag whether all three are present."""
    rows = read_tagged_documents(spark, data_dir).selectExpr(
        "tag", "'document' AS kind"
    )
    rows = rows.union(gold_phrases(spark, data_dir).selectExpr("tag", "'reference'"))
    rows = rows.union(
        read_valid_keyphrases(spark, data_dir).selectExpr("tag", "'keyphrase'")
    )
    count_exprs = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}_count")
        for kind in ("document", "reference", "keyphrase")
    )
    is_complete_sql = (
        "least(document_count, reference_count, keyphrase_count) > 0 AS is_complete"
    )
    return rows.groupBy("tag").agg(*count_exprs).selectExpr("*", is_complete_sql)


def normalize_retrieved_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tag's keyphrases around the gold phrases they contain, so that those count as exact matches."""
    entries = exact_match.split_entries(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir), TAG_KEYS
    )
    return entries.filter("entry_no IS NOT NULL")


def corpus_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact-match true positives, false positives and false negatives per tag."""
    return exact_match.count_hits(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir), TAG_KEYS
    )


def evaluate_exact_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each dataset's exact-match precision, recall, F1 and F2, micro-averaged over its id folders."""
    tables = Output(spark, output)
    counts, _ = run_in_parallel(
        spark,
        lambda: corpus_hit_counts(spark, data_dir),
        lambda: _quarantine_gold(tables, data_dir),
    )
    results = dataset_metrics(read_folder_corpora(spark, data_dir), counts)
    return publish_metrics(
        tables,
        results,
        "stored",
        {"corpora": "id folders", "keyphrases": "all stored runs"},
    )


def evaluate_registered_corpora(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each dataset's exact-match metrics over its registered corpora."""
    corpora, counts = run_in_parallel(
        spark,
        lambda: _read_registered_corpora(spark, data_dir),
        lambda: corpus_hit_counts(spark, data_dir),
    )
    results = dataset_metrics(corpora, counts)
    settings = {"corpora": "registry", "keyphrases": "all stored runs"}
    return publish_metrics(Output(spark, output), results, "registered", settings)


def evaluate_at_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[int] = (5, 10, 15, 100)
) -> DataFrame:
    """Compute each dataset's exact-match metrics on the top k keyphrases per tag, for each k in ``cutoffs``."""
    keyphrases = read_valid_keyphrases(spark, data_dir).select(
        "tag", "keyphrase", "score"
    )
    top_phrases = top_per_group(
        keyphrases,
        TAG_KEYS,
        [F.desc("score"), "keyphrase"],
        max(cutoffs),
        "phrase_rank",
    )
    top_phrases, references, corpora = (
        df.withColumn("cutoff", explode_literals(cutoffs))
        for df in (
            top_phrases,
            gold_phrases(spark, data_dir),
            read_folder_corpora(spark, data_dir),
        )
    )
    counts = exact_match.count_hits(
        top_phrases.filter("phrase_rank <= cutoff"), references, [*TAG_KEYS, "cutoff"]
    )
    return dataset_metrics(corpora, counts, ["cutoff"]).drop("corpora")


def rouge_l_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tag's top keyphrases against each of its gold phrases with unstemmed ROUGE-L."""
    return rouge.pair_scores(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir), TAG_KEYS
    )


def best_reference_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each of a tag's top keyphrases to its closest gold phrase by stemmed ROUGE-L."""
    return rouge.best_matches(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir), TAG_KEYS
    )


def evaluate_rouge_l(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the best-match ROUGE-L scores per id folder, and then per dataset."""
    tables = Output(spark, output)
    matches, _ = run_in_parallel(
        spark,
        lambda: best_reference_matches(spark, data_dir),
        lambda: _quarantine_gold(tables, data_dir),
    )
    return rouge.macro_metrics(read_folder_corpora(spark, data_dir), matches)


def evaluate_registered_rouge_l(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the best-match ROUGE-L scores per dataset, over its registered corpora."""
    corpora, matches = run_in_parallel(
        spark,
        lambda: _read_registered_corpora(spark, data_dir),
        lambda: best_reference_matches(spark, data_dir),
    )
    return rouge.macro_metrics(corpora, matches)


def evaluate_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each tag's stored keyphrases, such as another job's output, by exact match and ROUGE-L."""
    return tag_metrics(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir)
    )


def missed_gold_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gold phrases that stored runs missed, and flag whether each occurs in the corpus text."""
    outcomes = exact_match.phrase_outcomes(
        read_valid_keyphrases(spark, data_dir), gold_phrases(spark, data_dir), TAG_KEYS
    )
    missed = outcomes.filter("retrieved = 0").selectExpr(
        "tag", "phrase AS gold_phrase", "lower(phrase) AS phrase"
    )
    missed = materialize(
        join_skewed(
            missed, read_folder_corpora(spark, data_dir).select(*TAG_KEYS), TAG_KEYS
        )
    )
    texts = read_tagged_documents(spark, data_dir).withColumn("text", F.lower("text"))
    matches = (
        find_phrases(texts, missed, TAG_KEYS, "object_key")
        .selectExpr("tag", "phrase", "true AS in_text")
        .distinct()
    )
    return (
        missed.join(matches, ["tag", "phrase"], "left")
        .fillna(False, "in_text")
        .drop("phrase")
    )


def candidate_gold_coverage(
    spark: SparkSession,
    data_dir: str,
    max_lengths: Sequence[int] = (2, 3, 5, 10),
    model: Model | None = None,
) -> DataFrame:
    """Compute the fraction of gold phrases covered by candidate generation at each maximum n-gram length."""
    gold = (
        gold_phrases(spark, data_dir)
        .selectExpr("tag", "gold_phrase", "lower(gold_phrase) AS phrase")
        .distinct()
    )
    gold, model = run_in_parallel(
        spark,
        lambda: materialize(
            join_skewed(
                gold, read_folder_corpora(spark, data_dir), TAG_KEYS, "left_semi"
            )
        ),
        lambda: read_model(spark, data_dir, model),
    )
    ngrams = candidates(
        read_tagged_documents(spark, data_dir),
        TAG_KEYS,
        model,
        Settings(max_length=max(max_lengths)),
    )
    ngrams = ngrams.selectExpr("tag", "lower(ngram) AS phrase", "ngram_len")
    matches = join_skewed(
        ngrams, gold.select("tag", "phrase"), ["tag", "phrase"], "left_semi"
    ).distinct()
    pairs = gold.join(matches, ["tag", "phrase"], "left").withColumn(
        "max_length", explode_literals(max_lengths)
    )
    counts = pairs.groupBy(extract_dataset("tag").alias("dataset"), "max_length").agg(
        F.expr("count(*) AS gold_phrases"),
        F.expr("count_if(ngram_len <= max_length) AS covered"),
    )
    return counts.selectExpr("*", "covered / gold_phrases AS coverage")


def lookup_gold_frequencies(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Look up each gold phrase's frequency in its corpus, using one join instead of a query per phrase."""
    join_keys = ["tag", "ngram_len", "ngram"]
    gold_words = words("gold_phrase")
    gold = gold_phrases(spark, data_dir).select("tag", "gold_phrase").distinct()
    gold = gold.withColumns(
        {"ngram_len": F.size(gold_words), "ngram": F.array_join(gold_words, " ")}
    )
    gold, manifest, model = run_in_parallel(
        spark,
        lambda: materialize(gold),
        lambda: object_manifest(read_tagged_documents(spark, data_dir), TAG_KEYS),
        lambda: read_model(spark, data_dir, model),
    )
    gold_occurrences = join_skewed(
        metrics.sightings(manifest, TAG_KEYS, model, Settings()),
        gold.select(*join_keys),
        join_keys,
        "left_semi",
    )
    totals = metrics.sum_partials(
        metrics.compute_partials(gold_occurrences, TAG_KEYS), TAG_KEYS
    )
    return gold.join(totals, join_keys, "left").select(
        "tag", "gold_phrase", "ngram_len", "ngram_freq"
    )
