"""The built-in model: a lookup table mapping each word to a part-of-speech tag and an embedding.

A phrase's tags are its words' tags in order, and its embedding is the normalized sum of its word embeddings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions import arrow
from keyloom.functions.text import word_keys
from keyloom.functions.vectors import sum_rows, normalize_rows
from keyloom.models.base import Encoder, Model, ModelStep
from keyloom.operators.groups import join_skewed
from keyloom.workspace import materialize

# A word list within both limits (240 MB of vectors) is broadcast. A larger one is joined to the input rows.
MAX_BROADCAST_WORDS = 200_000
MAX_BROADCAST_DIMENSIONS = 300

DEFAULT_DIMENSIONS = 32
OUT_OF_VOCABULARY_TAG = "NOUN"
PUNCTUATION_TAG = "PUNCT"

# A word's core is the span from its first to its last Unicode letter, mark or number.
_WORD_CORE_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}](?:.*[\p{L}\p{M}\p{N}])?")


class Lexicon:
    """A task's in-memory lookup table for a word list, or for the subset that one batch needs."""

    def __init__(self, entries: pa.StructArray, dimensions: int):
        self._words = entries.field("word")
        # Both arrays end with two sentinel rows: for out-of-vocabulary words, and for words without a core.
        self._tags = pa.concat_arrays(
            [
                entries.field("pos_tag").cast(pa.string()),
                pa.array([OUT_OF_VOCABULARY_TAG, ""]),
            ]
        )
        vectors = (
            entries.field("embedding")
            .flatten()
            .to_numpy()
            .reshape(len(entries), dimensions)
        )
        self._vectors = np.pad(vectors, ((0, 2), (0, 0)))

    @cached_property
    def _row_of(self) -> dict[str, int]:
        return {word: index for index, word in enumerate(arrow.to_strings(self._words))}

    @cached_property
    def _code_of(self) -> Callable[[str], int]:
        """A function encoding a word as 4 * its row index, plus 2 for leading and 1 for trailing punctuation."""
        vocab, oov_index = self._row_of, len(self._words)

        @lru_cache(maxsize=1 << 18)
        def encode_word(word: str) -> int:
            if word.isalnum():
                return 4 * vocab.get(word.lower(), oov_index)
            if core := _WORD_CORE_PATTERN.search(word):
                return (
                    4 * vocab.get(core[0].lower(), oov_index)
                    + 2 * (core.start() > 0)
                    + (core.end() < len(word))
                )
            return 4 * (oov_index + 1) + 2

        return encode_word

    def digest(self) -> str:
        """Return a content hash that is independent of entry order."""
        order = pc.sort_indices(self._words).to_numpy()
        words_and_tags = [
            arrow.to_strings(column.take(order)) for column in (self._words, self._tags)
        ]
        return hashlib.sha256(
            repr(words_and_tags).encode() + self._vectors[order].tobytes()
        ).hexdigest()

    def _codes(self, distinct_words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self._code_of, arrow.to_strings(distinct_words)),
            np.int64,
            len(distinct_words),
        )

    def describe(self, distinct_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's tags, including those for surrounding punctuation, and its embedding."""
        codes = self._codes(distinct_words)
        prefix, suffix = (
            pc.if_else(codes & flag > 0, PUNCTUATION_TAG, "") for flag in (2, 1)
        )
        return (
            pc.binary_join_element_wise(
                prefix, self._tags.take(codes // 4), suffix, ""
            ),
            self._vectors[codes // 4],
        )

    def tag(self, phrases: pa.Array, languages: pa.Array) -> pa.Array:
        words, word_counts = arrow.split_words(phrases)
        return pc.binary_join(
            arrow.nest(
                self.describe(words.dictionary)[0].take(words.indices), word_counts
            ),
            "",
        )

    def encode(self, texts: pa.Array) -> np.ndarray:
        indices, word_counts = self._rows(texts)
        return normalize_rows(
            sum_rows(self._vectors.take(indices, axis=0), word_counts)
        )

    def known_words(self, texts: pa.Array) -> np.ndarray:
        indices, word_counts = self._rows(texts)
        return sum_rows(indices[:, None] < len(self._words), word_counts)[:, 0]

    def pool(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and mean embedding of each list's in-vocabulary tokens, using exact matching."""
        encoded = tokens.flatten().dictionary_encode()
        sizes = arrow.list_sizes(tokens)
        oov_index = len(self._words)
        indices = pa.array(
            [self._row_of.get(token) for token in arrow.to_strings(encoded.dictionary)],
            pa.int64(),
        )
        indices = indices.take(encoded.indices).fill_null(oov_index).to_numpy()
        counts = sum_rows(indices[:, None] < oov_index, sizes)
        return counts[:, 0].astype(np.int32), sum_rows(
            self._vectors.take(indices, axis=0), sizes
        ) / np.maximum(counts, 1)

    def _rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_counts = arrow.split_words(texts)
        return (self._codes(words.dictionary) // 4)[
            words.indices.to_numpy()
        ], word_counts


class WordListModel(Model):
    """A model backed by a table of ``word`` (lowercase, unique), ``pos_tag`` and ``embedding``.

    The same word list is used for all languages.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("word", "pos_tag", "embedding")
        truncated = self._entries.withColumn(
            "embedding", F.slice("embedding", 1, MAX_BROADCAST_DIMENSIONS + 1)
        )
        table = truncated.limit(MAX_BROADCAST_WORDS + 1).toArrow()
        self._dimensions = (
            len(table["embedding"][0]) if len(table) else DEFAULT_DIMENSIONS
        )
        self._shared = None
        if (
            len(table) <= MAX_BROADCAST_WORDS
            and self._dimensions <= MAX_BROADCAST_DIMENSIONS
        ):
            entry_array = pa.StructArray.from_arrays(
                [column.combine_chunks() for column in table], table.column_names
            )
            self._shared = entries.sparkSession.sparkContext.broadcast(
                Lexicon(entry_array, self._dimensions)
            )
        else:
            self._dimensions = len(self._entries.first().embedding)

    @cached_property
    def fingerprint(self) -> str:
        if self._shared is not None:
            return self._shared.value.digest()
        return str(self._entries.selectExpr("bit_xor(xxhash64(*))").first()[0])

    def map_batches(
        self, rows: DataFrame, text: Column, step: ModelStep, schema: StructType
    ) -> DataFrame:
        return self._map(rows, lambda: word_keys(text), step, schema)

    def quick_encoder(self) -> Encoder | None:
        broadcast_lexicon = self._shared
        return (
            None
            if broadcast_lexicon is None
            else lambda texts: broadcast_lexicon.value.encode(texts)
        )

    def mean_pool(self, sequences: DataFrame, keep_columns: list[str]) -> DataFrame:
        """Compute the mean embedding of each row's ``tokens`` as ``pooled``, masking out-of-vocabulary tokens."""

        def pool_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> arrow.Batches:
            for chunk in arrow.split_by_weight(
                batch, arrow.list_sizes(batch["tokens"]), 1 << 16
            ):
                counts, means = lexicon.pool(chunk["tokens"])
                yield arrow.extend_batch(
                    chunk,
                    keep_columns,
                    None,
                    active_tokens=counts,
                    pooled=arrow.from_matrix(means),
                )

        rows = sequences.selectExpr(
            *keep_columns, "transform(tokens, token -> lower(token)) AS tokens"
        )
        schema = arrow.extend_schema(
            rows, keep_columns, "active_tokens int, pooled array<double>"
        )
        return self._map(rows, lambda: F.col("tokens"), pool_batch, schema)

    def _map(
        self,
        rows: DataFrame,
        get_words: Callable[[], Column],
        step: ModelStep,
        schema: StructType,
    ) -> DataFrame:
        broadcast_lexicon = self._shared
        dimensions = self._dimensions
        if broadcast_lexicon is not None:
            return arrow.map_batches(
                rows, lambda batch: step(batch, broadcast_lexicon.value), schema
            )

        # Join each row to the entries for its words, then build a per-batch lexicon from them.
        rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        row_words = rows.select(
            "_row", F.explode(F.array_distinct(get_words())).alias("word")
        )
        entries = join_skewed(row_words, self._entries, ["word"]).groupBy("_row")
        entries = entries.agg(
            F.collect_list(F.struct(*self._entries.columns)).alias("_entries")
        )
        return arrow.map_batches(
            rows.join(entries.hint("merge"), "_row", "left"),
            lambda batch: step(batch, Lexicon(batch["_entries"].flatten(), dimensions)),
            schema,
        )
