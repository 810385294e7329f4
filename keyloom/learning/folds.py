"""Cross-validation fold assignment that is deterministic across runs and clusters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def assign_fold(column: str) -> Column:
    """Return the fold index: the sum of the text's code points modulo ``FOLDS``."""
    characters = F.regexp_extract_all(column, F.lit("(?s)."), 0)
    return F.aggregate(
        characters, F.lit(0), lambda acc, char: (acc + F.ascii(char)) % FOLDS
    )
