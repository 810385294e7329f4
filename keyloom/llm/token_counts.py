"""Token counting for unigram tokenizers without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary matches in a word, and a Viterbi pass tracks the best score and its
piece count at each character, with no lattice or backtracking. Scoring, tie-breaking and unknown-character handling
follow the unigram model of the ``tokenizers`` library, so the counts equal the lengths of its encodings.
"""

from __future__ import annotations

import json
import math
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from keyloom.functions.arrow import list_sizes, to_strings
from keyloom.llm.batches import map_texts, sum_runs, repartition_small_input
from keyloom.llm.words import WordCache

WORD_START = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

_METASPACE_PRE_TOKENIZER = {
    "type": "Metaspace",
    "replacement": WORD_START,
    "prepend_scheme": "always",
    "split": True,
}


def unigram_from_sentencepiece(path: str | Path) -> Tokenizer:
    """Build a unigram tokenizer from a SentencePiece model file. It splits on spaces and applies no normalization.

    A unigram model's log-probabilities are used unchanged. A BPE model stores merge ranks instead, which are converted
    to log-probabilities using Zipf's law, so the result only approximates the BPE tokenizer.
    """
    model = SentencePieceProcessor(model_file=str(path))
    piece_ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not model.is_byte(i)
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(scores, 1)
        }
    byte_pieces = [model.id_to_piece(i) for i in piece_ids if model.is_byte(i)]
    min_score = min(scores.values())
    vocabulary = [
        (piece, min_score)
        for piece in [model.id_to_piece(model.unk_id()), *byte_pieces]
    ] + [*scores.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, bool(byte_pieces)))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(WORD_START, "always", True)
    return tokenizer


class UnigramCounter:
    """Counts the tokens in each text. Special token strings are treated as ordinary text."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if model["type"] != "Unigram" or model["unk_id"] is None:
            raise ValueError(
                "token counts need a unigram tokenizer with an unknown token"
            )
        self.scores = dict(model["vocab"])
        self.unknown = model["vocab"][model["unk_id"]][0]
        self.unknown_score = min(score for _, score in model["vocab"]) - UNKNOWN_PENALTY
        fallback_bytes = [
            byte for byte in range(256) if f"<0x{byte:02X}>" in self.scores
        ]
        self.spelt_bytes = frozenset(fallback_bytes if model["byte_fallback"] else ())
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.splits_at_spaces = config["pre_tokenizer"] == _METASPACE_PRE_TOKENIZER

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        if self.normalizer is not None:
            texts = pa.array(
                map(self.normalizer.normalize_str, to_strings(texts)), pa.string()
            )
        words = self._words(texts)
        counts = sum_runs(
            self._memo.values(words.flatten()).to_numpy(), list_sizes(words)
        )
        return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0))

    def _words(self, texts: pa.StringArray) -> pa.ListArray:
        if self.splits_at_spaces:
            # These words omit the WORD_START prefix, which is added only on a cache miss.
            spaced = pc.replace_substring(texts, WORD_START, " ")
            return pc.split_pattern(pc.replace_substring_regex(spaced, r"\A ", ""), " ")
        if self.splitter is None:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        words = [
            [word for word, _ in self.splitter.pre_tokenize_str(text)]
            for text in to_strings(texts)
        ]
        return pa.array(words, pa.list_(pa.string()))

    @cached_property
    def _memo(self) -> WordCache:
        prefix = WORD_START if self.splits_at_spaces else ""
        return WordCache(
            lambda words: [self.count(prefix + word) for word in words], pa.int32()
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, piece == self.unknown))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    def count(self, word: str) -> int:
        """Count the pieces in the best segmentation. Ties go to the path whose last piece starts earliest."""
        # Matches are ordered by end position, longest first. Out-of-vocabulary characters are treated as unknown.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown = (1, self.unknown_score, True)
            unknown_matches = [
                (pos, unknown)
                for pos, char in enumerate(word)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(word)
        piece_counts = [0] * (len(word) + 1)
        # Consecutive unknowns are merged. Maps the end of each run to (run start, piece count before the run).
        unknown_runs = {}

        def count_pieces_at(end: int) -> int:
            return (
                unknown_runs[end][1]
                + self._unknown_pieces(word[unknown_runs[end][0] : end])
                if end in unknown_runs
                else piece_counts[end]
            )

        for last_pos, (length, score, is_unknown) in matches:
            end = last_pos + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end] = path_score
                if is_unknown:
                    unknown_runs[end] = unknown_runs.get(start) or (
                        start,
                        piece_counts[start],
                    )
                elif unknown_runs:
                    unknown_runs.pop(end, None)
                    piece_counts[end] = count_pieces_at(start) + 1
                else:
                    piece_counts[end] = piece_counts[start] + 1
        return count_pieces_at(len(word))

    def _unknown_pieces(self, run: str) -> int:
        encoded = run.encode()
        return (
            len(encoded)
            if run not in self.scores and self.spelt_bytes.issuperset(encoded)
            else 1
        )


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each ``doc_id``, ``text`` row. Counting requires no shuffle.

    ``tokenizer`` must use a unigram model; load one with ``Tokenizer.from_file`` or ``unigram_from_sentencepiece``.

    Texts and words are never truncated, and no special tokens are added. A null or empty text has 0 tokens.
    Tie-breaking matches the tokenizer. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    counts = map_texts(
        documents.sparkSession, "text", UnigramCounter(tokenizer), "bigint"
    )
    return repartition_small_input(documents).select("doc_id", counts.alias("n_tokens"))
