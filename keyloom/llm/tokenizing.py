"""Utilities for encoding texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from keyloom.functions.arrow import list_sizes, nest, to_strings
from keyloom.llm.batches import sizes_to_offsets
from keyloom.llm.words import WordCache, concat_list_groups, split_before_spaces

# Normalizers that never cross word boundaries, and pre-tokenizers that split on all whitespace and discard it.
_WORD_LOCAL_NORMALIZERS = [
    *(
        {"type": step_type}
        for step_type in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITESPACE_PRE_TOKENIZERS = [
    *(
        {"type": step_type}
        for step_type in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
    ),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Words are encoded in batches, with this rarely used separator after each word.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256

# Byte-level tokenizers split letters from punctuation, so a word need not be re-encoded for each trailing mark.
_PUNCTUATION_MARKS = ".,"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _flatten_steps(component: dict | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    return (
        [
            step
            for child in component[steps_key]
            for step in _flatten_steps(child, steps_key)
        ]
        if steps_key in component
        else [component]
    )


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding each word separately is guaranteed to match encoding the whole text."""
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _flatten_steps(config["normalizer"], "normalizers")
        )
        and any(step in _WHITESPACE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
            for step in pre_tokenizers[1:]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def supports_space_split_encoding(config: dict) -> bool:
    """Return whether encoding the parts from ``split_before_spaces`` is guaranteed to match encoding the whole text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            {" ", *_PUNCTUATION_MARKS} & set(token["content"]) or token["rstrip"]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def load_tokenizer(config_json: str) -> Tokenizer:
    """Load a tokenizer for use in a Spark task, with padding and truncation disabled."""
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], texts: list[str], id_type: np.dtype
) -> pa.ListArray:
    """Apply ``encode`` to batches of short texts and return the token ids of each text."""
    ids, sizes = [np.empty(0, id_type)], []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        id_lists = encode(texts[start : start + _WORDS_PER_CALL])
        ids.append(np.fromiter(chain.from_iterable(id_lists), id_type))
        sizes.extend(map(len, id_lists))
    return nest(np.concatenate(ids), sizes)


def plain_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class DocumentEncoder:
    """Encodes whole texts, without padding, truncation or special tokens, and appends ``end_id`` to each.

    Encodings are cached per distinct word when the tokenizer config guarantees identical token ids.
    """

    def __init__(self, tokenizer_path: str | Path, end_id: int):
        if end_id < 0:
            raise ValueError("end_id must not be negative")
        self.definition = Path(tokenizer_path).read_text("utf-8")
        self.end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        config = json.loads(self.definition)
        self._by_word = supports_per_word_encoding(config)
        self._by_spaced_word = supports_space_split_encoding(config)

    def __call__(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each text, packed as ``id_type``."""
        return pack(*self.encode(texts))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids in input order and the token count per text."""
        if self._by_spaced_word:
            words, word_counts = split_before_spaces(texts, _PUNCTUATION_MARKS)
            id_lists = concat_list_groups(self._memo.values(words), word_counts)
        else:
            id_lists = (
                self._memo.joined_lists(texts)
                if self._by_word
                else self._encode_each(to_strings(texts))
            )
        sizes = list_sizes(id_lists)
        return (
            np.insert(id_lists.flatten().to_numpy(), np.cumsum(sizes), self.end_id),
            sizes + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self.definition)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words, self._list_type)

    def _ids(self, text: str) -> list[int]:
        return plain_ids(self._tokenizer, [text])[0]

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [np.array(self._ids(text), self.id_type) for text in texts], self._list_type
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        if self._by_spaced_word:
            return encode_in_batches(
                partial(plain_ids, self._tokenizer), words, self.id_type
            )
        separator_ids = self._ids(_SEPARATOR)
        if len(separator_ids) != 1:
            return self._encode_each(words)
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        batch_texts = (f" {_SEPARATOR} ".join([*batch, ""]) for batch in batches)
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batch_texts)), self.id_type
        )
        separator_positions = np.flatnonzero(ids == separator_ids[0])
        if len(separator_positions) != len(words):
            # A word's own encoding contains the separator id, so fall back to encoding words individually.
            return self._encode_each(words)
        return nest(
            np.delete(ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )


def pack(ids: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive runs of token ids into binary values, one per entry in ``sizes``."""
    offsets = pa.array(sizes_to_offsets(sizes) * ids.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )


def unpack_token_ids(
    values: pa.BinaryArray, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flattened token ids in input order and the token count per value."""
    buffers = values.to_numpy(zero_copy_only=False)
    return (
        np.frombuffer(b"".join(buffers), id_type),
        np.fromiter(map(len, buffers), np.int64) // id_type.itemsize,
    )
