"""Support for a user-supplied encoder and taggers that operate on whole phrases."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from keyloom.functions import arrow
from keyloom.functions.vectors import normalize_rows
from keyloom.models.base import Model, ModelStep, ModelUnavailableError

Encoder = Callable[[list[str]], np.ndarray]
Tagger = Callable[[list[str]], Sequence[str]]

# Models loaded by this Python worker, reused across tasks.
_model_cache: dict[tuple[str, str | None], Encoder | Tagger] = {}


class CustomModel(Model):
    """A model defined by picklable loader functions, each called at most once per Python worker.

    An encoder maps a list of texts to a matrix with one row per text, of any length. A tagger maps a
    list of phrases to their tag strings. Phrases in a language without a tagger are never candidates.
    ``version`` identifies the model across runs and defaults to a hash of the pickled loaders.
    """

    def __init__(
        self,
        load_encoder: Callable[[], Encoder],
        load_taggers: Mapping[str, Callable[[], Tagger]],
        version: str | None = None,
    ):
        self._id = uuid.uuid4().hex
        self._load_encoder = load_encoder
        self._load_taggers = dict(load_taggers)
        self._version = (
            version
            or hashlib.sha256(
                cloudpickle.dumps((load_encoder, self._load_taggers))
            ).hexdigest()
        )

    @property
    def fingerprint(self) -> str:
        return self._version

    def map_batches(
        self, rows: DataFrame, text: Column, step: ModelStep, schema: StructType
    ) -> DataFrame:
        return arrow.map_batches(rows, lambda batch: step(batch, self), schema)

    def _load_once(self, language: str | None, loader: Callable):
        if (self._id, language) not in _model_cache:
            try:
                _model_cache[self._id, language] = loader()
            except Exception as error:
                raise ModelUnavailableError(
                    f"a model could not be loaded: {error}"
                ) from error
        return _model_cache[self._id, language]

    def tag(self, phrases: pa.Array, languages: pa.Array) -> pa.Array:
        tags = np.full(len(phrases), None, object)
        language_codes = languages.to_numpy(zero_copy_only=False)
        for language, loader in self._load_taggers.items():
            indices = np.flatnonzero(language_codes == language)
            if len(indices):
                tags[indices] = self._load_once(language, loader)(
                    arrow.to_strings(phrases.take(indices))
                )
        return pa.array(tags, pa.string())

    def encode(self, texts: pa.Array) -> np.ndarray:
        encoder = self._load_once(None, self._load_encoder)
        return normalize_rows(np.asarray(encoder(arrow.to_strings(texts)), np.float64))

    def known_words(self, texts: pa.Array) -> np.ndarray:
        return arrow.split_words(texts)[1]
