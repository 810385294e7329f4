"""Pipeline that turns raw documents into a stream of token ids for training.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last returns
unmodified input rows and preserves the input schema. See each stage's operator for how it handles null, empty, long
and duplicate rows and empty tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from keyloom import filesystem
from keyloom.llm.decontamination import drop_contaminated
from keyloom.llm.jobs import MIX_SETTINGS, cyclic_weights, read_input, store_and_verify
from keyloom.llm.mixing import mix_documents
from keyloom.llm.quality import drop_low_quality
from keyloom.llm.simhash import drop_near_duplicates
from keyloom.workspace import new_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and sources that mostly fail the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source weights. Documents without words are dropped."""
    return mix_documents(docs, cyclic_weights, MIX_SETTINGS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates; return ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``."""
    return store_and_verify(docs, store)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet.

    Results are written to ``STAGE/ATTEMPT/rows`` under ``output``, which defaults to a new directory in the shared
    workspace. Token ids are written to ``store`` next to the final result. Rerunning with the same ``output`` resumes
    after the last completed stage.
    """
    docs = read_input(spark, sf_dir, "documents")
    output = output or new_folder(spark, "corpus")
    for name, stage in STAGES:
        marker_glob = f"{output}/{name}/*/finished"
        attempt_dir = f"{output}/{name}/{uuid.uuid4().hex}"
        if not filesystem.glob(spark, marker_glob):
            stage_kwargs = (
                {"store": f"{attempt_dir}/store"} if stage is write_token_ids else {}
            )
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{attempt_dir}/rows"
            )
            filesystem.write_new_file(spark, f"{attempt_dir}/finished", b"")
        docs = spark.read.parquet(
            filesystem.glob(spark, marker_glob)[0].removesuffix("finished") + "rows"
        )
    return docs
