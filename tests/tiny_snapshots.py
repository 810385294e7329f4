"""Build valid ONNX and tokenizer files for tiny lookup models with synthetic test weights."""

import json

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from keyloom import filesystem

LABELS = ["NOUN", "VERB", "ADJ", "ADV", "NUM", "DET", "PUNCT"]
SPECIAL_TOKENS = ["[UNK]", "[CLS]", "[SEP]"]


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def build_lookup_model(table: np.ndarray) -> bytes:
    """Build a serialized ONNX model that maps each ID in ``input_ids`` to its row in ``table``."""
    float32, int64 = 1, 7

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    num_rows, num_columns = table.shape
    weights = _encode_message(
        (1, num_rows),
        (1, num_columns),
        (2, float32),
        (8, "table"),
        (9, table.astype("<f4").tobytes()),
    )
    node = _encode_message((1, "table"), (1, "input_ids"), (2, "output"), (4, "Gather"))
    io_fields = (11, encode_value_info("input_ids", int64)), (
        12,
        encode_value_info("output", float32),
    )
    return _encode_message(
        (1, 8),
        (7, _encode_message((1, node), (2, "lookup"), (5, weights), *io_fields)),
        (8, _encode_message((2, 13))),
    )


def write_snapshots(
    spark: SparkSession,
    output_dir: str,
    pos_tags: dict[str, str],
    embeddings: np.ndarray,
    max_tokens: int = 128,
) -> None:
    """Write encoder and English POS tagger snapshots. ``embeddings`` must have one row per token in ``pos_tags``."""
    vocabulary = {
        token: index for index, token in enumerate([*SPECIAL_TOKENS, *pos_tags])
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.Lowercase(),
        pre_tokenizers.BertPreTokenizer(),
    )
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    logits = np.eye(len(LABELS))[[LABELS.index(tag) for tag in pos_tags.values()]]
    config = {
        "max_position_embeddings": max_tokens,
        "id2label": dict(enumerate(LABELS)),
    }
    for model_name, table in (("encoder", embeddings), ("tagger-en", logits)):
        files = {
            "model.onnx": build_lookup_model(
                np.pad(table, ((len(SPECIAL_TOKENS), 0), (0, 0)))
            ),
            "tokenizer.json": tokenizer.to_str().encode(),
            "config.json": json.dumps(config).encode(),
        }
        for file_name, content in files.items():
            filesystem.write_new_file(
                spark, f"{output_dir}/{model_name}/{file_name}", content
            )
