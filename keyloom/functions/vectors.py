"""Vector arithmetic: on columns, and on the matrices of one batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.common import ColumnOrName


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b),
        F.lit(0.0),
        lambda total, x: total + x,
    )


def safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """The length of each row, and 1 for a zero row."""
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where(lengths > 0, lengths, 1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; zero rows stay zero."""
    return matrix / safe_row_norms(matrix)[:, None]


def sum_rows(matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of rows, in double precision. Runs of one size are summed together."""
    sums = np.zeros((len(sizes), matrix.shape[1]))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        runs = np.flatnonzero(sizes == size)
        sums[runs] = matrix.take(starts[runs] + np.arange(size)[:, None], axis=0).sum(
            0, dtype=np.float64
        )
    return sums


def similarities(vectors: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """The dot products within each group of a ``(groups, members, dimensions)`` array, or with ``others``."""
    return vectors @ (vectors if others is None else others).swapaxes(-1, -2)


def single_precision_margin(vectors: np.ndarray) -> float:
    """More than two dot products of such vectors, none longer than 1, can shift against each other as ``float32``."""
    return 2 * (vectors.shape[-1] + 2) * float(np.finfo(np.float32).eps)


def distances(
    vectors: np.ndarray, metric: str, others: np.ndarray | None = None
) -> np.ndarray:
    """The distances between the unit vectors within each group, or from them to ``others``."""
    others = vectors if others is None else others
    if metric == "cosine":
        cosines = similarities(vectors, others)
        return np.subtract(1.0, cosines, out=cosines)
    squared = metric in ("euclidean", "l2")
    term = np.square if squared else np.abs
    total = np.zeros(vectors.shape[:-1] + others.shape[-2:-1])
    gap = np.empty_like(total)
    for own, other in zip(
        *(np.ascontiguousarray(np.moveaxis(side, -1, 0)) for side in (vectors, others))
    ):
        total += term(
            np.subtract(own[..., :, None], other[..., None, :], out=gap), out=gap
        )
    return np.sqrt(total, out=total) if squared else total
