"""Word vectors from co-occurrence counts, using positive pointwise mutual information (PPMI) and truncated SVD.

Levy and Goldberg (2014) show that this factorizes the same matrix as skip-gram training. Unlike skip-gram, it
is deterministic and keeps the vocabulary distributed: context words are hashed to a fixed number of
columns, so only a fixed-size basis is shared between tasks. The basis is computed by subspace iteration
(Halko, Martinsson and Tropp, 2011), with one pass over the word rows per iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions import arrow
from keyloom.functions.text import word_keys
from keyloom.functions.vectors import sum_rows, normalize_rows
from keyloom.operators.groups import spread
from keyloom.operators.ngrams import explode_contexts
from keyloom.session import ship_package
from keyloom.workspace import materialize

MAX_CONTEXT_COLUMNS = 1 << 14
ITERATIONS = 4

_OVERSAMPLING_DIMENSIONS = 8
_SLICE_ENTRIES = 1 << 16

# Context distribution smoothing exponent; reduces PMI's bias toward rare context words.
_SMOOTHING = 0.75

# A word with this relative frequency gets half the vector norm of a rare word (Arora, Liang and Ma, 2017).
_SIF_SMOOTHING = 1e-3


def _cooccurrences(texts: DataFrame, window: int, min_count: int) -> DataFrame:
    """Return each ``word`` with its ``freq`` and non-zero co-occurrence ``cells`` (at most ``MAX_CONTEXT_COLUMNS``)."""
    contexts = explode_contexts(spread(texts), []).select(
        word_keys("context").alias("words")
    )
    contexts = contexts.selectExpr(
        "words",
        f"transform(words, word -> int(pmod(xxhash64(word), {MAX_CONTEXT_COLUMNS}))) AS hashes",
    )
    # Count the center word under the sentinel column -1 to get its frequency.
    pairs = (
        contexts.selectExpr("hashes", "posexplode_outer(words) AS (at, word)")
        .filter("word IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(at - {window}, 0), least(at + {window}, size(hashes) - 1))) AS by",
        )
        .selectExpr("word", "if(by = at, -1, hashes[by]) AS column")
    )
    cells_by_word = pairs.groupBy("word", "column").count().groupBy("word")
    cooccurrences = cells_by_word.agg(
        F.expr("sum(count) FILTER (WHERE column < 0) AS freq"),
        F.expr(
            "collect_list(struct(column, count)) FILTER (WHERE column >= 0) AS cells"
        ),
    )
    return cooccurrences.filter(f"freq >= {min_count}")


def _iter_ppmi_slices(
    batch: pa.RecordBatch, context_probs: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batch slices with their PPMI entries in COO format (row, column, value). Rows are L2-normalized."""
    for chunk in arrow.split_by_weight(
        batch, arrow.list_sizes(batch["cells"]), _SLICE_ENTRIES
    ):
        cells, row = arrow.unnest(chunk["cells"])
        column = cells.field("column").to_numpy()
        count = cells.field("count").to_numpy()
        pmi = np.log(count / np.bincount(row, count)[row] / context_probs[column])
        row = row[pmi > 0]
        column = column[pmi > 0]
        pmi = pmi[pmi > 0]
        yield chunk, row, column, pmi / np.sqrt(np.bincount(row, pmi**2))[row]


def _multiply_gramian(
    word_rows: DataFrame, context_probs: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A'A @ basis`` for the PPMI matrix ``A``. Each task emits one partial product."""
    rank = basis.shape[1]

    def compute_partial(batches: arrow.Batches) -> arrow.Batches:
        product = np.zeros((rank, MAX_CONTEXT_COLUMNS))
        for batch in filter(len, batches):
            for chunk, row, column, ppmi in _iter_ppmi_slices(batch, context_probs):
                for axis, basis_vector in enumerate(np.ascontiguousarray(basis.T)):
                    projected = np.bincount(
                        row, ppmi * basis_vector[column], len(chunk)
                    )
                    product[axis] += np.bincount(
                        column, ppmi * projected[row], MAX_CONTEXT_COLUMNS
                    )
        yield pa.record_batch(
            {"axis": np.arange(rank), "partial": arrow.from_matrix(product)}
        )

    def sum_partials(key: tuple, batches: arrow.Batches) -> arrow.Batches:
        total = sum(arrow.to_matrix(batch["partial"]).sum(0) for batch in batches)
        yield pa.record_batch(
            {"axis": [key[0]], "partial": arrow.from_matrix(total[None])}
        )

    schema = "axis bigint, partial array<double>"
    sums = (
        word_rows.select("cells")
        .mapInArrow(compute_partial, schema)
        .groupBy("axis")
        .applyInArrow(sum_partials, schema)
    )
    return arrow.to_matrix(sums.toArrow().sort_by("axis")["partial"].combine_chunks()).T


def train(texts: DataFrame, dimensions: int, window: int, min_count: int) -> DataFrame:
    """Return ``word``, ``freq`` and ``embedding`` for each word occurring at least ``min_count`` times in ``text``.

    Vectors are weighted by smooth inverse frequency (SIF), so content words dominate a phrase's summed vector.
    """
    ship_package(texts.sparkSession)
    word_rows = materialize(_cooccurrences(texts, window, min_count))
    totals = (
        word_rows.selectExpr("inline(cells)")
        .groupBy("column")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    context_probs = (
        np.bincount(
            totals["column"].to_numpy(), totals["count"].to_numpy(), MAX_CONTEXT_COLUMNS
        )
        ** _SMOOTHING
    )
    context_probs /= max(context_probs.sum(), 1)
    total_freq = word_rows.selectExpr("sum(freq)").first()[0]

    basis = np.random.default_rng(0).standard_normal(
        (MAX_CONTEXT_COLUMNS, 1 + dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(ITERATIONS if total_freq else 0):
        basis = np.linalg.svd(
            _multiply_gramian(word_rows, context_probs, basis), full_matrices=False
        )[0]
    # Drop the top component, which is common to all words, and normalize signs for reproducibility.
    basis = basis[:, 1 : 1 + dimensions]
    basis = basis * np.sign(basis[np.abs(basis).argmax(0), np.arange(dimensions)])

    def embed(batch: pa.RecordBatch) -> arrow.Batches:
        for chunk, row, column, ppmi in _iter_ppmi_slices(batch, context_probs):
            unit_vectors = normalize_rows(
                sum_rows(
                    basis[column] * ppmi[:, None],
                    np.bincount(row, minlength=len(chunk)),
                )
            )
            sif_weights = _SIF_SMOOTHING / (
                _SIF_SMOOTHING + chunk["freq"].to_numpy() / total_freq
            )
            vectors = arrow.from_matrix(
                (unit_vectors * sif_weights[:, None]).astype(np.float32)
            )
            yield arrow.extend_batch(chunk, ["word", "freq"], None, embedding=vectors)

    return arrow.map_batches(
        word_rows,
        embed,
        arrow.extend_schema(word_rows, ["word", "freq"], "embedding array<float>"),
    )
