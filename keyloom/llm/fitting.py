"""Fit small log-linear models on a bounded sample of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LBFGS_HISTORY_SIZE = 10


def sample_labelled_rows(df: DataFrame, columns: list[str], limit: int) -> list[tuple]:
    """Collect a deterministic, hash-based sample of at most ``limit`` rows with no nulls in ``columns``."""
    non_null_df = df.select(*columns).dropna()
    return [
        tuple(row)
        for row in non_null_df.orderBy(F.xxhash64(*columns)).limit(limit).collect()
    ]


def log_sum_exp(scores: np.ndarray) -> np.ndarray:
    """Compute ``log(sum(exp(scores)))`` along the last axis."""
    # The last axis is short, so NumPy reduces much faster if it is moved to the front.
    slices = np.ascontiguousarray(np.moveaxis(scores, -1, 0))
    max_scores = slices.max(axis=0)
    return max_scores + np.log(np.exp(slices - max_scores).sum(axis=0))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - log_sum_exp(scores)[..., None]


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Avoid BLAS: its threading overhead far outweighs the speedup for arrays this small.
    return (left * right).sum()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting at ``x``. ``objective`` returns ``(loss, gradient)``."""
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for x_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(x_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        _, grad_delta, curvature = (
            history[-1]
            if history
            else (None, gradient, _dot(gradient, gradient) ** 0.5)
        )
        direction *= curvature / max(_dot(grad_delta, grad_delta), 1e-30)
        for x_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - _dot(grad_delta, direction) / curvature
            ) * x_delta

        while (expected_decrease := -_dot(gradient, direction)) > 1e-7 * max(
            abs(loss), 1
        ):
            new_loss, new_gradient = objective(x + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return x
        if (curvature := _dot(direction, new_gradient - gradient)) > 0:
            history.append((direction, new_gradient - gradient, curvature))
        x = x + direction
        loss = new_loss
        gradient = new_gradient
    return x
