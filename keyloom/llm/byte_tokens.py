"""A common interface over tokenizer libraries that maps each token to the bytes it represents."""

from __future__ import annotations

import json
from functools import cached_property, partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from keyloom.llm.tokenizing import (
    supports_space_split_encoding,
    encode_in_batches,
    load_tokenizer,
    plain_ids,
)

_ID_TYPE = np.dtype(np.int32)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
)

_SPACE_MARKER = "▁"


class ByteTokenizer(Protocol):
    """A tokenizer whose ``spellings`` maps each token ID to its bytes (empty for special tokens).

    If ``by_spaced_word`` is true, encoding the parts from ``split_before_spaces`` gives the same IDs as the full text.
    """

    spellings: list[bytes]
    by_spaced_word: bool

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode space-prefixed texts as token IDs. Special token strings are treated as plain text."""


class ByteLevelTokenizer:
    """Adapter for a byte-level BPE file from the ``tokenizers`` library."""

    def __init__(self, path: Path):
        self._definition = path.read_text("utf-8")
        config = json.loads(self._definition)
        if (config["decoder"] or {}).get("type") != "ByteLevel" or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(
                f"the tokens of {path.name} don't spell out the bytes of a text"
            )
        added = {
            token["id"]: b"" if token["special"] else token["content"].encode()
            for token in config["added_tokens"]
        }
        vocab = (
            (token_id, token)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added
        )
        bytes_by_id = added | {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token_id, token in vocab
        }
        self.spellings = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.by_spaced_word = supports_space_split_encoding(config)

    @cached_property
    def _encode_some(self) -> partial:
        tokenizer = load_tokenizer(self._definition)
        tokenizer.encode_special_tokens = True
        return partial(plain_ids, tokenizer)

    def encode(self, texts: list[str]) -> pa.ListArray:
        return encode_in_batches(self._encode_some, texts, _ID_TYPE)


class SentencePieceTokenizer:
    """Adapter for a SentencePiece model. Strips the input's leading space if the model adds its own prefix space."""

    def __init__(self, path: Path):
        self._model = SentencePieceProcessor(model_proto=path.read_bytes())
        self.spellings = list(map(self._spell, range(self._model.get_piece_size())))
        self.by_spaced_word = not any(
            b" " in token_bytes.lstrip(b" ") for token_bytes in self.spellings
        )
        self._added_spaces = int(
            self.spellings[self._model.encode("a")[0]].startswith(b" ")
        )

    def _spell(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_control(token_id) or self._model.is_unknown(token_id):
            return b""
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        ids = (
            self._model.encode(
                [text[self._added_spaces :] for text in texts], num_threads=1
            )
            if texts
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))


def load_byte_tokenizer(path: str | Path) -> ByteTokenizer:
    """Load a tokenizer from a ``tokenizers`` library ``.json`` file or a SentencePiece model file."""
    path = Path(path)
    return (
        ByteLevelTokenizer(path)
        if path.suffix == ".json"
        else SentencePieceTokenizer(path)
    )
