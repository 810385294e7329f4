"""Language model interfaces used by the operators."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.arrow import Batches

_GUARDED_BATCH_BYTES = 1 << 20


class ModelUnavailableError(RuntimeError):
    """A model could not be loaded. No text is to blame for that, so it always stops the job."""


class LoadedModel(Protocol):
    """The inference interface of a model loaded in a Spark task."""

    def tag(self, phrases: pa.Array, languages: pa.Array) -> pa.Array:
        """Return each phrase's part-of-speech tags, joined without a separator, or null if it cannot be tagged."""

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: its unit vector, or zeros if the text is entirely out of vocabulary."""

    def known_words(self, texts: pa.Array) -> np.ndarray:
        """Count the words in each text that contribute to its embedding."""


ModelStep = Callable[[pa.RecordBatch, LoadedModel], Batches]
Encoder = Callable[[pa.Array], np.ndarray]


class Model(ABC):
    """A model that can be distributed to the tasks of a Spark job."""

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """A unique model identifier, which prevents reusing results produced by a different model."""

    @abstractmethod
    def map_batches(
        self, rows: DataFrame, text: Column, step: ModelStep, schema: StructType
    ) -> DataFrame:
        """Run ``step(batch, loaded_model)`` on every batch of ``rows``.

        For each row, ``text`` must contain every word that the step will pass to the model.
        """

    def quick_encoder(self) -> Encoder | None:
        """Return an encoder usable in any task if re-encoding is cheaper than shuffling vectors, otherwise None."""
        return None


class GuardedModel(Model):
    """A model wrapper that records step failures in an extra ``error`` column instead of raising.

    A failed batch is bisected to isolate the bad rows. Each yields a row with the ``error``, its existing columns, and
    nulls for the rest. Running out of memory is not a row-level error: it fails the task so that Spark retries it.
    """

    def __init__(self, model: Model):
        self._model = model

    @property
    def fingerprint(self) -> str:
        return self._model.fingerprint

    def map_batches(
        self, rows: DataFrame, text: Column, step: ModelStep, schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def run_or_bisect(
            batch: pa.RecordBatch, loaded_model: LoadedModel
        ) -> list[pa.RecordBatch]:
            try:
                return [
                    result.append_column("error", pa.nulls(len(result), pa.string()))
                    for result in step(batch, loaded_model)
                ]
            except (ModelUnavailableError, MemoryError):
                raise
            except Exception as error:
                error_message = f"{type(error).__name__}: {error}"
            if midpoint := len(batch) // 2:
                return run_or_bisect(batch[:midpoint], loaded_model) + run_or_bisect(
                    batch[midpoint:], loaded_model
                )
            input_columns = dict(zip(batch.column_names, batch.columns))
            columns = {
                field.name: input_columns.get(field.name, pa.nulls(1, field.type))
                for field in arrow_schema
            }
            return [pa.record_batch({**columns, "error": [error_message]})]

        def process_batch(batch: pa.RecordBatch, loaded_model: LoadedModel) -> Batches:
            # Results are buffered until their slice completes, so keep slices small.
            slice_size = max(
                1, len(batch) * _GUARDED_BATCH_BYTES // max(batch.nbytes, 1)
            )
            for start in range(0, len(batch), slice_size):
                yield from run_or_bisect(batch.slice(start, slice_size), loaded_model)

        return self._model.map_batches(
            rows, text, process_batch, StructType([*schema]).add("error", "string")
        )
