"""Pretrained neural models loaded from snapshots and run with ONNX Runtime.

A snapshot folder contains ``encoder/`` and one ``tagger-LANGUAGE/`` per language. Each is a standard ONNX
export of a transformer: ``model.onnx``, ``tokenizer.json`` and ``config.json``. An encoder's first output
is its token embeddings; a tagger's is its logits for the tags in the config's ``id2label``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from keyloom import filesystem
from keyloom.config import require
from keyloom.models.custom import CustomModel
from keyloom.workspace import new_folder

DEFAULT_MAX_TOKENS = 512
BATCH_TOKENS = 8_192


class _TransformerModel:
    """A tokenizer and its ONNX model. Texts over the maximum sequence length are split into windows."""

    def __init__(self, folder: Path):
        # Import lazily because these optional dependencies are only needed for snapshots.
        import onnxruntime
        import tokenizers

        # Spark allocates one core per task, so both libraries must run single-threaded.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.config = json.loads((folder / "config.json").read_text())
        self._tokenizer = tokenizers.Tokenizer.from_file(str(folder / "tokenizer.json"))
        self._tokenizer.no_padding()
        max_positions = self.config.get("max_position_embeddings", DEFAULT_MAX_TOKENS)
        self._tokenizer.enable_truncation(min(max_positions, DEFAULT_MAX_TOKENS))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(folder / "model.onnx", options)

    def run(self, texts: list[str]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        """Yield ``(windows, text indices, outputs)`` per batch, bucketing windows by length to avoid padding.

        Each text's windows stay in order, because only the last can be shorter than the others.
        """
        windows_by_length = {}
        for text_index, encoding in enumerate(self._tokenizer.encode_batch_fast(texts)):
            for window in (encoding, *encoding.overflowing):
                windows_by_length.setdefault(len(window), []).append(
                    (window, text_index)
                )
        for length in sorted(filter(None, windows_by_length), reverse=True):
            batch_size = max(1, BATCH_TOKENS // length)
            for start in range(0, len(windows_by_length[length]), batch_size):
                windows, text_indices = zip(
                    *windows_by_length[length][start : start + batch_size]
                )
                ids = np.array([window.ids for window in windows], np.int64)
                tensors = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                inputs = {
                    input_spec.name: tensors[input_spec.name]
                    for input_spec in self._session.get_inputs()
                }
                yield windows, np.array(text_indices), self._session.run(None, inputs)[
                    0
                ]


class SentenceEncoder:
    """Encodes each text by mean pooling its token embeddings."""

    def __init__(self, model_path: str):
        self._network = _TransformerModel(Path(SparkFiles.get(model_path)))
        _, _, embeddings = next(self._network.run(["text"]))
        self._dimensions = embeddings.shape[2]

    def __call__(self, texts: list[str]) -> np.ndarray:
        sums = np.zeros((len(texts), self._dimensions))
        token_counts = np.zeros(len(texts))
        for _, text_indices, embeddings in self._network.run(texts):
            np.add.at(sums, text_indices, embeddings.sum(1, dtype=np.float64))
            np.add.at(token_counts, text_indices, embeddings.shape[1])
        return sums / np.maximum(token_counts, 1)[:, None]


class SubwordTagger:
    """Builds a tag string for each phrase, with one tag per subword token."""

    def __init__(self, model_path: str):
        self._network = _TransformerModel(Path(SparkFiles.get(model_path)))
        labels = self._network.config["id2label"]
        self._labels = np.array(
            [labels[str(index)] for index in range(len(labels))] + [""], object
        )

    def __call__(self, phrases: list[str]) -> list[str]:
        tags = [""] * len(phrases)
        for windows, phrase_indices, logits in self._network.run(phrases):
            is_special = np.array(
                [window.special_tokens_mask for window in windows], bool
            )
            for index, labels in zip(
                phrase_indices,
                self._labels[np.where(is_special, -1, logits.argmax(2))].tolist(),
            ):
                tags[index] += "".join(labels)
        return tags


def load_snapshots(
    spark: SparkSession, folder: str, language_code: str | None = None
) -> CustomModel:
    """Load the model from a snapshot folder, which must contain a tagger for ``language_code`` if one is given.

    The job uses a uniquely named copy of the folder, which each executor fetches once.
    """
    languages = [
        path.rpartition("tagger-")[2]
        for path in filesystem.glob(spark, f"{folder}/tagger-*")
    ]
    require(
        filesystem.exists(spark, f"{folder}/encoder/model.onnx"),
        f"{folder} has no encoder",
    )
    require(
        language_code in (None, *languages),
        f"{folder} has no tagger for {language_code!r}",
    )
    staging_path = new_folder(spark, "snapshots")
    filesystem.copy(spark, folder, staging_path)
    spark.sparkContext.addFile(staging_path, recursive=True)
    staging_name = staging_path.rpartition("/")[2]
    taggers = {
        language: partial(SubwordTagger, f"{staging_name}/tagger-{language}")
        for language in languages
    }
    version = json.dumps(filesystem.versions(spark, f"{folder}/*/*"))
    return CustomModel(
        partial(SentenceEncoder, f"{staging_name}/encoder"), taggers, version
    )
