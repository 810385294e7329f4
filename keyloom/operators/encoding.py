"""POS tagging and embeddings for phrases and documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.patterns import tag_pattern
from keyloom.functions.text import segments
from keyloom.functions.vectors import sum_rows
from keyloom.models import LoadedModel, Model


def with_tags(df: DataFrame, column: str, model: Model) -> DataFrame:
    """Add ``tags`` and ``matches_pattern`` columns for a phrase column.

    The input must have ``language_code`` and ``pos_pattern`` columns.
    """
    input_columns = df.columns

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        tags = loaded_model.tag(batch[column], batch["language_code"])
        pairs = zip(arrow.to_strings(batch["pos_pattern"]), arrow.to_strings(tags))
        matches = [
            tag_pattern(pattern).matches(phrase_tags) for pattern, phrase_tags in pairs
        ]
        yield arrow.extend_batch(
            batch, input_columns, None, tags=tags, matches_pattern=matches
        )

    schema = arrow.extend_schema(
        df, input_columns, "tags string, matches_pattern boolean"
    )
    return model.map_batches(df, F.col(column), process_batch, schema)


def with_vectors(df: DataFrame, column: str, model: Model) -> DataFrame:
    """Add ``known_words`` and ``unit_vector`` columns for a text column."""
    input_columns = df.columns

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        known_counts = loaded_model.known_words(batch[column])
        vectors = arrow.from_matrix(loaded_model.encode(batch[column]))
        yield arrow.extend_batch(
            batch,
            input_columns,
            None,
            known_words=known_counts.astype(np.int32),
            unit_vector=vectors,
        )

    schema = arrow.extend_schema(
        df, input_columns, "known_words int, unit_vector array<double>"
    )
    return model.map_batches(df, F.col(column), process_batch, schema)


def segment_texts() -> Column:
    """Split a document's ``text`` into the segments passed to the encoder."""
    return segments("text").segment.alias("segments")


def mean_segment_vectors(
    segment_lists: pa.ListArray, loaded_model: LoadedModel
) -> np.ndarray:
    """Average each document's segment vectors. Dotting a row with a unit vector gives the mean cosine similarity."""
    segment_counts = arrow.list_sizes(segment_lists)
    return (
        sum_rows(loaded_model.encode(segment_lists.flatten()), segment_counts)
        / np.maximum(segment_counts, 1)[:, None]
    )


def compute_centroids(documents: DataFrame, keys: list[str], model: Model) -> DataFrame:
    """Compute each document's ``segments`` count and ``centroid``, dropping documents with no segments."""

    def process_batch(
        batch: pa.RecordBatch, loaded_model: LoadedModel
    ) -> arrow.Batches:
        batch = batch.filter(arrow.list_sizes(batch["texts"]) > 0)
        for chunk in arrow.split_by_weight(
            batch, arrow.list_sizes(batch["texts"]), 256
        ):
            segment_counts = arrow.list_sizes(chunk["texts"]).astype(np.int32)
            centroids = arrow.from_matrix(
                mean_segment_vectors(chunk["texts"], loaded_model)
            )
            yield arrow.extend_batch(
                chunk, keys, None, segments=segment_counts, centroid=centroids
            )

    schema = arrow.extend_schema(
        documents, keys, "segments int, centroid array<double>"
    )
    model_input = documents.select(*keys, segment_texts().alias("texts"))
    return model.map_batches(
        model_input, F.concat_ws(" ", "texts"), process_batch, schema
    )
