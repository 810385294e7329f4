"""Jobs that demonstrate text segmentation and n-gram counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.config import Settings
from keyloom.functions import text
from keyloom.operators import ngrams
from keyloom.operators.groups import spread
from keyloom.operators.manifests import corpus_documents
from keyloom.sources.inputs import read_table

__all__ = [
    "ngram_window_counts",
    "pack_segments",
    "split_contexts",
    "unigram_frequencies",
]


def split_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text object into contexts: sentence-like units whose boundaries a phrase cannot cross."""
    objects = spread(read_table(spark, data_dir, "text_objects"))
    contexts = objects.select(
        "object_key", F.posexplode(text.contexts("text")).alias("index", "context")
    )
    return contexts.selectExpr("object_key", "index + 1 AS context_no", "context")


def pack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each text object's contexts into encoder input segments of up to 256 words."""
    objects = spread(read_table(spark, data_dir, "text_objects"))
    segments = objects.select(
        "object_key", F.posexplode(text.segments("text")).alias("index", "packed")
    )
    return segments.selectExpr("object_key", "index + 1 AS segment_no", "packed.*")


def unigram_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per corpus folder, preserving case and punctuation and excluding URLs."""
    return ngrams.word_counts(
        spread(corpus_documents(read_table(spark, data_dir, "text_objects"))),
        ["corpus"],
    )


def ngram_window_counts(
    spark: SparkSession, data_dir: str, max_length: int = Settings.max_length
) -> DataFrame:
    """Count all word n-grams per corpus folder, before any filtering."""
    return ngrams.window_counts(
        corpus_documents(read_table(spark, data_dir, "text_objects")),
        ["corpus"],
        max_length,
    )
