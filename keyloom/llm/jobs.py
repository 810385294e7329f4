"""Training-data jobs that run each operator on a data directory with the corpus preparation settings.

The directory contains ``documents.parquet`` (doc_id, text, source), ``benchmark.parquet`` (item_id, text),
``pages.parquet`` (page_id, url, html), ``conversations.parquet`` (conv_id, turn, role, text) and ``embeddings.parquet``
(vec_id, embedding, label).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.alignment import Aligner, align_tokens, describe_alignments
from keyloom.llm.boilerplate import remove_boilerplate_lines
from keyloom.llm.byte_tokens import load_byte_tokenizer
from keyloom.llm.chat import format_chats
from keyloom.llm.decontamination import find_contamination
from keyloom.llm.hard_negatives import mine_hard_negatives
from keyloom.llm.license_notices import generate_training_paragraphs
from keyloom.llm.licenses import (
    LicenseClassifier,
    scan_licenses,
    train_license_classifier,
)
from keyloom.llm.main_text import (
    extract_main_text,
    load_pretrained_model,
    train_page_model,
)
from keyloom.llm.mixing import MixSettings, plan_mix
from keyloom.llm.packing import split_documents, assemble_sequences, pack_pieces
from keyloom.llm.quality import evaluate_quality
from keyloom.llm.simhash import find_near_duplicate_groups
from keyloom.llm.token_counts import count_tokens, unigram_from_sentencepiece
from keyloom.llm.token_store import read_token_store, write_token_store
from keyloom.llm.tokenizing import tokenizer_file
from keyloom.sources.inputs import find_parquet_folder
from keyloom.workspace import materialize_as_table, new_folder

__all__ = [
    "benchmark_contamination",
    "document_licenses",
    "document_quality",
    "document_token_counts",
    "documents_without_boilerplate",
    "formatted_chats",
    "hard_negative_triples",
    "near_duplicates",
    "packed_pieces",
    "page_main_texts",
    "source_mix",
    "stored_token_ids",
    "tokenizer_alignments",
]

ENCODING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024

WEIGHT_CYCLE = (3, 1, 2)
MIX_SETTINGS = MixSettings(total_epochs=1.5, max_epochs=2)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        f"{find_parquet_folder(spark, data_dir, name)}/{name}.parquet"
    )


def cyclic_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle(WEIGHT_CYCLE), len(sources)))


def store_and_verify(
    documents: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back and return each document's offset, token count and checksum.

    The store is written to the shared folder unless ``output`` is set.
    """
    spark = documents.sparkSession
    store_dir = output or new_folder(spark, "tokens")
    write_token_store(
        documents,
        store_dir,
        tokenizer_file(ENCODING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored_df = read_token_store(spark, store_dir, packed=True)
    return stored_df.select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4 AS n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_input(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store all documents as compressed token ids and return each document's offset, token count and checksum."""
    return store_and_verify(
        read_input(spark, data_dir, "documents"), output, tokenizer_dir
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document with a unigram model built from ``COUNTING_VOCABULARY``."""
    tokenizer = unigram_from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(read_input(spark, data_dir, "documents"), tokenizer)


def document_licenses(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Detect document licences with a classifier trained on the ``labelled`` Parquet table or synthetic paragraphs."""
    if labelled:
        classifier = train_license_classifier(spark.read.parquet(labelled))
    else:
        classifier = LicenseClassifier(generate_training_paragraphs())
    return scan_licenses(read_input(spark, data_dir, "documents"), classifier)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after applying the minimum-cost repair to its role order."""
    return format_chats(read_input(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's word allocation in a weighted 1.5-epoch mix, using each document at most twice."""
    return plan_mix(
        read_input(spark, data_dir, "documents"), cyclic_weights, MIX_SETTINGS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains an exact or fuzzy match of a benchmark item."""
    return find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    return remove_boilerplate_lines(read_input(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the document and its source pass the quality checks."""
    return evaluate_quality(read_input(spark, data_dir, "documents"))


def page_main_texts(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Extract each page's main text with a model trained on the ``labelled`` Parquet table, or the pretrained model."""
    model = (
        train_page_model(spark.read.parquet(labelled))
        if labelled
        else load_pretrained_model()
    )
    return extract_main_text(read_input(spark, data_dir, "pages"), model)


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report how common the aligned token pairs are in the corpus."""
    aligner = Aligner(
        *(
            load_byte_tokenizer(tokenizer_file(name, tokenizer_dir))
            for name in ALIGNED_TOKENIZERS
        )
    )
    return describe_alignments(
        align_tokens(read_input(spark, data_dir, "documents"), aligner), aligner
    )


def hard_negative_triples(
    spark: SparkSession, data_dir: str, anchors: str = "true"
) -> DataFrame:
    """Mine positives and hard negatives for embeddings matching the SQL predicate ``anchors`` (all by default)."""
    return mine_hard_negatives(
        read_input(spark, data_dir, "embeddings"), F.expr(anchors)
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    sequences: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum.

    If ``sequences`` is the path of a new directory, the assembled sequences are written there as Parquet.
    """
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = split_documents(
        read_input(spark, data_dir, "documents"),
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        capacity,
    )
    pieces_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    if not sequences:
        return pack_pieces(pieces_df.drop("ids"), capacity)
    packed_df = materialize_as_table(
        pack_pieces(pieces_df, capacity), compression="zstd"
    )
    assemble_sequences(packed_df).write.parquet(sequences, compression="zstd")
    return packed_df.drop("ids")
