"""Word tokenization on ASCII whitespace, and a cache for per-word results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyloom.functions.arrow import list_sizes, to_strings
from keyloom.llm.batches import (
    to_byte_buffers,
    sizes_to_offsets,
    sum_runs,
    from_byte_buffers,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MEMO_BYTES = 64 << 20


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words if is_nonempty.all() else words.filter(is_nonempty), sum_runs(
        is_nonempty, list_sizes(word_lists)
    )


def split_before_spaces(
    texts: pa.StringArray, delimiters: str = ""
) -> tuple[pa.StringArray, np.ndarray]:
    """Like ``split_words``, but lossless: split texts before each space that follows a visible character.

    A split never isolates a single space, and never follows U+0080 to U+00BF or U+1000 to U+3FFF. These ranges cover
    all non-ASCII whitespace as well as U+2581, the space marker in some vocabularies. Texts are also split where one of
    the ASCII ``delimiters`` follows a letter from a to z.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.append(data == 0x20, False)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    for delimiter in delimiters:
        is_boundary[1:-1] |= (
            (data[1:] == ord(delimiter))
            & (data[:-1] >= ord("a"))
            & (data[:-1] <= ord("z"))
        )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, split_offsets, pa.string()), np.diff(
        np.searchsorted(split_offsets, offsets)
    )


def concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(sizes_to_offsets(group_sizes)), lists.values
    )


def count_words(texts: pa.StringArray) -> pa.Array:
    return pa.array(split_words(texts)[1])


class WordCache:
    """Caches the results of an expensive per-word function, using at most ``MEMO_BYTES``.

    Frequent words appear early, so a full cache stops adding entries rather than evicting. Results are unaffected.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array | list], value_type: pa.DataType
    ):
        self._compute = compute
        self._value_type = value_type
        self._known = pa.schema(
            {"word": pa.string(), "value": value_type}
        ).empty_table()

    def values(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        return self._of_distinct(encoded.dictionary).take(encoded.indices)

    def joined_lists(self, texts: pa.StringArray) -> pa.ListArray:
        """Concatenate the per-word results of each text. The cached function must return a list per word."""
        words, word_counts = split_words(texts)
        return concat_list_groups(self.values(words), word_counts)

    def _of_distinct(self, words: pa.StringArray) -> pa.Array:
        # Build the hash table from the batch and probe it with the cache, so that the table stays small.
        batch_indices = pc.index_in(self._known["word"], value_set=words)
        cached = self._known["value"].filter(batch_indices.is_valid())
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            {
                "word": new_words,
                "value": pa.array(
                    self._compute(to_strings(new_words)), self._value_type
                ),
            }
        )
        if len(new_entries) and self._known.nbytes + new_entries.nbytes <= MEMO_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return (
            pa.chunked_array(
                cached.chunks + new_entries["value"].chunks, self._value_type
            )
            .combine_chunks()
            .take(order)
        )
