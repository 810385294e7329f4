"""General column helpers."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Scores, distances and ranks are compared at this precision so that ties don't depend on summation order.
DECIMALS = 9


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it repeatedly inside lambda functions."""
    return F.transform(F.array(value), body)[0]


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def explode_literals(values: Iterable[object]) -> Column:
    """Explode a short list of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def run_epoch() -> Column:
    """Return the current time in epoch seconds as a literal, so it stays constant across actions."""
    return F.lit(int(time.time())).cast("bigint").alias("run_epoch")
