"""Jobs that validate, tag and embed phrases, and extract keyphrase candidates from n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import Settings, setting_columns, to_full_match_pattern
from keyloom.functions.keys import extract_dataset
from keyloom.functions.phrases import has_brackets_or_quotes, is_balanced, is_wellformed
from keyloom.models import Model, WordListModel
from keyloom.operators import encoding, ngrams
from keyloom.operators.candidates import candidates
from keyloom.operators.groups import spread
from keyloom.operators.manifests import corpus_documents
from keyloom.sources.inputs import read_model, read_table

__all__ = [
    "candidate_contributions",
    "candidate_funnel",
    "check_wellformed_phrases",
    "document_centroids",
    "embed_phrases",
    "find_candidates",
    "find_candidates_custom_pattern",
    "masked_mean_pool",
    "tag_phrases",
]

# Noun phrases that may start with a determiner and may contain a conjunction or a preposition.
WIDE_NOUN_PHRASE_PATTERN = "(DET)?((PROPN|NOUN)+|(PROPN|NOUN)*(ADJ|VERB)+(PROPN|NOUN)+|(PROPN|NOUN|ADJ|VERB)+(CCONJ|ADP(DET)?)(PROPN|NOUN)+)"


def read_stored_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct stored keyphrases across all tags into a ``phrase`` column."""
    keyphrases = read_table(spark, data_dir, "stored_keyphrases").filter(
        "keyphrase IS NOT NULL"
    )
    return keyphrases.selectExpr("keyphrase AS phrase").distinct()


def check_wellformed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored keyphrases for balanced brackets and properly paired quotes."""
    checks = {
        "is_balanced": is_balanced("phrase"),
        "is_wellformed": is_wellformed("phrase"),
    }
    return read_stored_phrases(spark, data_dir).withColumns(checks)


def tag_phrases(
    spark: SparkSession,
    data_dir: str,
    language_code: str = Settings.language_code,
    model: Model | None = None,
) -> DataFrame:
    """Add part-of-speech tags to stored keyphrases and check them against the noun phrase pattern."""
    setting_cols = setting_columns(
        Settings(language_code=language_code), "language_code", "pos_pattern"
    )
    phrases = read_stored_phrases(spark, data_dir).select("phrase", *setting_cols)
    tagged = encoding.with_tags(phrases, "phrase", read_model(spark, data_dir, model))
    return tagged.select("phrase", "tags", "matches_pattern")


def embed_phrases(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Encode stored keyphrases as unit vectors."""
    return encoding.with_vectors(
        read_stored_phrases(spark, data_dir),
        "phrase",
        read_model(spark, data_dir, model),
    )


def document_centroids(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Compute each text object's centroid as the mean of its segments' unit vectors."""
    objects = spread(read_table(spark, data_dir, "text_objects"))
    return encoding.compute_centroids(
        objects, ["object_key"], read_model(spark, data_dir, model)
    )


def masked_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the vectors of the in-vocabulary tokens in each sequence."""
    sequences = spread(
        read_table(spark, data_dir, "token_rows").filter("tokens IS NOT NULL")
    )
    return WordListModel(read_table(spark, data_dir, "word_model")).mean_pool(
        sequences, ["dataset", "document_id"]
    )


def find_candidates(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Find each text object's candidates: well-formed n-grams of up to ten words that form a noun phrase."""
    objects = read_table(spark, data_dir, "text_objects")
    candidates_df = candidates(
        objects, ["object_key"], read_model(spark, data_dir, model), Settings()
    )
    return candidates_df.select("object_key", "ngram", "ngram_len", "occurrences")


def find_candidates_custom_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = WIDE_NOUN_PHRASE_PATTERN,
    max_length: int = 5,
    model: Model | None = None,
) -> DataFrame:
    """Find each ID folder's candidates using a custom part-of-speech pattern that must match the entire tag string."""
    settings = Settings(
        max_length=max_length, pos_pattern=to_full_match_pattern(pattern)
    )
    documents = corpus_documents(read_table(spark, data_dir, "text_objects"))
    candidates_df = candidates(
        documents, ["corpus"], read_model(spark, data_dir, model), settings, ["tags"]
    )
    return candidates_df.groupBy("corpus", "ngram", "tags").agg(
        F.sum("occurrences").alias("occurrences")
    )


def candidate_contributions(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Score how well each candidate represents its text object, and keep those with positive similarity."""
    objects = read_table(spark, data_dir, "text_objects")
    scored = candidates(
        objects,
        ["object_key"],
        read_model(spark, data_dir, model),
        Settings(),
        ["contribution"],
    )
    return scored.filter("contribution > 0").select(
        "object_key", "ngram", "ngram_len", "occurrences", "contribution"
    )


def candidate_funnel(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Count the n-gram occurrences that pass each candidate filter, by dataset and n-gram length."""
    settings = Settings()
    model = read_model(spark, data_dir, model)
    documents = corpus_documents(read_table(spark, data_dir, "text_objects"))
    documents = documents.withColumn("dataset", extract_dataset("corpus"))
    contexts = ngrams.explode_contexts(spread(documents), ["dataset"])
    # Derive window counts from context lengths, and generate n-gram text only where it could be malformed.
    window_counts = ngrams.window_sizes(
        contexts, ["dataset"], settings.max_length
    ).drop("words")
    to_validate = ngrams.windows(
        contexts.filter(has_brackets_or_quotes("context")),
        ["dataset"],
        settings.max_length,
    )
    malformed = to_validate.filter(~is_wellformed("ngram")).selectExpr(
        "dataset", "ngram_len", "1 AS malformed"
    )
    scored = candidates(
        documents, ["dataset", "object_key"], model, settings, ["contribution"]
    )
    stages = window_counts.unionByName(malformed, allowMissingColumns=True).unionByName(
        scored, allowMissingColumns=True
    )
    return stages.groupBy("dataset", "ngram_len").agg(
        F.expr("sum(windows) AS windows"),
        F.expr("sum(windows) - count(malformed) AS wellformed"),
        F.expr("nvl(sum(occurrences), 0) AS candidates"),
        F.expr("sum(if(contribution > 0, occurrences, 0)) AS contributing"),
    )
