"""Scan documents for licence notices at the paragraph level.

A logistic regression over word unigrams and bigrams predicts a licence family or ``unknown``. Its probabilities are
calibrated on held-out paragraphs. A prediction is confirmed only if the paragraph matches a template of that family.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrow import list_sizes, nest
from keyloom.llm.batches import (
    map_texts,
    sizes_to_offsets,
    sum_runs,
    repartition_small_input,
)
from keyloom.llm.fitting import sample_labelled_rows, log_softmax, minimize
from keyloom.llm.license_notices import ALL_RIGHTS_RESERVED, UNKNOWN, notice_templates
from keyloom.llm.license_templates import LicenseTemplates, terms
from keyloom.llm.words import WordCache

# Every n-gram found in at least two training paragraphs is a feature, so this also bounds the broadcast model's size.
MAX_TRAINING_PARAGRAPHS = 20_000

# Low enough for two families to both reach the threshold, as with dual licensing.
MIN_PROBABILITY = 0.3

# Allows one edit per eight template terms.
MIN_SIMILARITY = 0.75

_HOLDOUT_INTERVAL = 5
_PENALTY = 0.1
_FINDING_FIELDS = {
    "start": pa.int64(),
    "length": pa.int64(),
    "family": pa.string(),
    "probability": pa.float64(),
    "similarity": pa.float64(),
}
_FINDINGS_SCHEMA = "array<struct<start: bigint, length: bigint, family: string, probability: double, similarity: double>>"


def split_paragraphs(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened paragraphs of all texts and the paragraph count per text.

    Each line ends a paragraph unless it wraps mid-sentence.
    """
    lines = pc.split_pattern(texts, "\n")
    is_wrapped = pc.match_substring_regex(lines.flatten(), r"[a-z,]\r?\z")
    ends_paragraph = ~is_wrapped.to_numpy(zero_copy_only=False)
    ends_paragraph[np.cumsum(list_sizes(lines)) - 1] = True
    paragraphs = nest(
        lines.flatten(), np.diff(np.flatnonzero(ends_paragraph), prepend=-1)
    )
    return pc.binary_join(paragraphs, "\n"), sum_runs(ends_paragraph, list_sizes(lines))


def _sparse_matmul(
    row_indices: np.ndarray, col_indices: np.ndarray, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply a sparse binary matrix in coordinate (COO) format by a dense matrix."""
    return np.stack(
        [
            np.bincount(row_indices, column[col_indices], n_rows)
            for column in dense.T.copy()
        ],
        axis=1,
    )


class NgramFeatures:
    """Extracts binary unigram and bigram features using a vocabulary built from the training paragraphs."""

    def __init__(self, paragraphs: Sequence[str]):
        counts = Counter()
        for words in map(terms, paragraphs):
            counts.update(dict.fromkeys([*zip(words), *pairwise(words)], 1))
        ngrams = [ngram for ngram, count in counts.items() if count > 1]
        self.words = {
            word: word_id for word_id, word in enumerate(sorted(set().union(*ngrams)))
        }
        bigram_keys = (
            self.words[ngram[0]] * len(self.words) + self.words[ngram[1]]
            for ngram in ngrams
            if len(ngram) == 2
        )
        self.pairs = pa.array(sorted(bigram_keys), pa.int64())
        self.size = len(self.words) + len(self.pairs)

    def _number_words(self, words: list[str]) -> list[list[int]]:
        return [[self.words.get(term, -1) for term in terms(word)] for word in words]

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._number_words, pa.list_(pa.int32()))

    def __call__(self, paragraphs: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph and feature indices of the feature matrix's nonzero entries."""
        encoded = self._memo.joined_lists(paragraphs)
        positions = np.flatnonzero(encoded.values.to_numpy() >= 0)
        word_ids = encoded.values.to_numpy()[positions].astype(np.int64)
        rows = np.repeat(np.arange(len(paragraphs)), list_sizes(encoded))[positions]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_ids = pc.index_in(
            word_ids[bigram_starts] * len(self.words) + word_ids[bigram_starts + 1],
            value_set=self.pairs,
        )
        bigram_rows = rows[
            bigram_starts[bigram_ids.is_valid().to_numpy(zero_copy_only=False)]
        ]
        flat_indices = [
            rows * self.size + word_ids,
            bigram_rows * self.size
            + len(self.words)
            + bigram_ids.drop_null().to_numpy(),
        ]
        return np.divmod(
            pc.unique(np.concatenate(flat_indices)).to_numpy(), max(self.size, 1)
        )


class LicenseClassifier:
    """Multinomial logistic regression trained on ``(text, family)`` examples, which must fit in memory.

    A fifth of the examples is held out to fit a temperature and an offset for the ``unknown`` class (Platt scaling).
    """

    def __init__(self, examples: Sequence[tuple[str, str]]):
        examples = sorted(set(examples))
        self.families = [
            UNKNOWN,
            *sorted({family for _, family in examples} - {UNKNOWN}),
        ]
        if len(self.families) < 2:
            raise ValueError("training needs paragraphs of at least one licence family")
        texts = pa.array([text for text, _ in examples])
        labels = np.eye(len(self.families))[
            [self.families.index(family) for _, family in examples]
        ]
        is_holdout = np.array(
            [zlib.crc32(text.encode()) % _HOLDOUT_INTERVAL == 0 for text, _ in examples]
        )
        self.features = NgramFeatures(texts.filter(~is_holdout).to_pylist())
        self.weights = self._fit(texts.filter(~is_holdout), labels[~is_holdout])
        inverse_temperature, offset = self._calibrate(
            self._scores(texts.filter(is_holdout)), labels[is_holdout]
        )
        self.weights *= inverse_temperature
        self.weights[-1, 0] += offset

    def probabilities(self, paragraphs: pa.StringArray) -> np.ndarray:
        """Return class probabilities with one row per paragraph and one column per entry in ``families``."""
        return np.exp(log_softmax(self._scores(paragraphs)))

    def _scores(self, paragraphs: pa.StringArray) -> np.ndarray:
        return (
            _sparse_matmul(*self.features(paragraphs), self.weights, len(paragraphs))
            + self.weights[-1]
        )

    def _fit(self, paragraphs: pa.StringArray, labels: np.ndarray) -> np.ndarray:
        """Fit to one-hot labels and return one row of weights per feature, plus a final row of intercepts."""
        rows, columns = self.features(paragraphs)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = log_softmax(
                _sparse_matmul(rows, columns, weights, len(labels)) + weights[-1]
            )
            errors = np.exp(log_probs) - labels
            gradient = (
                _sparse_matmul(columns, rows, errors, self.features.size)
                + _PENALTY * weights[:-1]
            )
            loss = _PENALTY / 2 * np.sum(weights[:-1] ** 2) - np.sum(log_probs * labels)
            return loss, np.vstack([gradient, errors.sum(axis=0)])

        return minimize(
            objective, np.zeros((self.features.size + 1, labels.shape[1])), steps=80
        )

    @staticmethod
    def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
        # Platt's label smoothing is stronger for rare classes. The smoothed mass goes to the closest competing classes.
        smoothing = (labels / (labels.sum(axis=0) + 2)).sum(axis=1, keepdims=True)
        targets = labels * (1 - smoothing) + smoothing * np.exp(
            log_softmax(np.where(labels > 0, -np.inf, logits))
        )
        is_unknown = np.arange(labels.shape[1]) == 0

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = log_softmax(params[0] * logits + params[1] * is_unknown)
            errors = np.exp(log_probs) - targets
            return -np.sum(log_probs * targets), np.array(
                [np.sum(errors * logits), errors[:, 0].sum()]
            )

        return minimize(objective, np.array([1.0, 0.0]), steps=30)


def train_license_classifier(
    labelled_df: DataFrame, max_paragraphs: int = MAX_TRAINING_PARAGRAPHS
) -> LicenseClassifier:
    """Train on at most ``max_paragraphs`` rows with ``text`` and ``family`` (``unknown`` for ordinary text)."""
    return LicenseClassifier(
        sample_labelled_rows(labelled_df, ["text", "family"], max_paragraphs)
    )


class LicenseScanner:
    """Finds the paragraphs of each text with a predicted licence family and scores their template similarity."""

    def __init__(
        self,
        classifier: LicenseClassifier,
        templates: Mapping[str, Sequence[str]],
        min_probability: float,
    ):
        self.classifier = classifier
        self.min_probability = min_probability
        self.templates = {
            family: LicenseTemplates(family, templates.get(family, ()))
            for family in classifier.families
        }

    def __call__(self, texts: pa.StringArray) -> pa.Array:
        paragraphs, counts = split_paragraphs(texts)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        lengths = pc.utf8_length(paragraphs).to_numpy()
        offsets = sizes_to_offsets(lengths + 1)
        starts = offsets[:-1] - offsets[sizes_to_offsets(counts)[text_indices]]
        probabilities = self.classifier.probabilities(paragraphs)[:, 1:]
        findings = [[] for _ in range(len(texts))]
        for row, column in zip(*np.nonzero(probabilities >= self.min_probability)):
            family = self.classifier.families[column + 1]
            probability = round(probabilities[row, column], 4)
            similarity = self.templates[family].similarity(paragraphs[row].as_py())
            findings[text_indices[row]].append(
                (starts[row], lengths[row], family, probability, similarity)
            )
        return pa.array(findings, pa.list_(pa.struct(_FINDING_FIELDS)))


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id``, ``license``, ``families`` and ``findings``, without a shuffle.

    ``findings`` lists every prediction with its paragraph span (zero-based ``start`` and ``length``, in code points),
    so predictions without a template match can be reviewed. ``families`` lists the confirmed families, sorted.
    ``license`` is the first confirmed family in the text, because licence texts often go on to mention other licences
    and list those of bundled works. Ties within a paragraph are broken by highest probability, then by name. An
    all-rights-reserved notice is selected only if no licence is granted.

    Every paragraph is classified, regardless of text length. If no family is confirmed, as for null or empty text,
    ``license`` is ``unknown``. Duplicate rows and null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    scanner = LicenseScanner(
        classifier,
        notice_templates() if templates is None else templates,
        min_probability,
    )
    findings_col = map_texts(
        documents.sparkSession, "text", scanner, _FINDINGS_SCHEMA
    ).alias("findings")
    confirmed = F.filter(
        "findings", lambda finding: finding["similarity"] >= min_similarity
    )
    sort_keys = F.transform(
        confirmed,
        lambda finding: F.struct(
            finding["family"] == ALL_RIGHTS_RESERVED,
            finding["start"],
            -finding["probability"],
            finding["family"].alias("family"),
        ),
    )
    scanned_df = repartition_small_input(documents).select("doc_id", findings_col)
    return scanned_df.select(
        "doc_id",
        F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )
