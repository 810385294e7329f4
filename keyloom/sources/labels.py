"""Readers for evaluation inputs: stored keyphrases and gold phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.common import is_finite
from keyloom.functions.decoding import parse_json
from keyloom.functions.keys import corpus_name
from keyloom.sources.inputs import read_table


def read_valid_keyphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored keyphrase records that have a non-null phrase and a finite score."""
    return (
        read_table(spark, data_dir, "stored_keyphrases")
        .filter("keyphrase IS NOT NULL")
        .filter(is_finite("score"))
    )


def _read_parsed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold objects, adding ``tag`` (null for unrecognized key formats) and ``phrases`` (null if unparseable)."""
    is_string_array = (
        "schema_of_variant(json.keyphrases) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    )
    cast_expr = f"if({is_string_array}, cast(json.keyphrases AS array<string>), null)"
    phrases = parse_json(
        "body", "struct<document_id: string, keyphrases: variant>", cast_expr
    )
    objects = read_table(spark, data_dir, "gold_objects")
    return objects.withColumns(
        {"tag": corpus_name("object_key", "keyphrases"), "phrases": phrases}
    )


def gold_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-empty ``gold_phrase``, with its ``tag`` and sort keys ``object_key`` and ``position``."""
    objects = _read_parsed_gold(spark, data_dir).filter("tag IS NOT NULL")
    phrases = objects.select(
        "tag",
        "object_key",
        F.posexplode_outer("phrases").alias("position", "gold_phrase"),
    )
    return phrases.filter("gold_phrase != ''")


def read_invalid_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gold objects with an invalid key or phrase list, each with a rejection ``reason``."""
    objects = _read_parsed_gold(spark, data_dir).filter(
        "tag IS NULL OR phrases IS NULL"
    )
    return objects.withColumn(
        "reason",
        F.expr("if(tag IS NULL, 'key is in no id folder', 'no list of phrases')"),
    )
