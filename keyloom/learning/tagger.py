"""POS tagger that assigns an out-of-vocabulary word the most frequent tag of its longest known suffix.

The model is a table of ``ending`` and ``predicted_tag``. Training is an aggregation and inference is a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.models.word_list import OUT_OF_VOCABULARY_TAG
from keyloom.operators.groups import join_skewed

MAX_SUFFIX_LENGTH = 5

# Suffixes seen in fewer words than this would overfit to those words.
MIN_SUPPORT = 2

_SUFFIXES_SQL = f"explode(transform(sequence(0, least(length(word), {MAX_SUFFIX_LENGTH})), n -> right(word, n))) AS ending"


def train(words: DataFrame, model_keys: Sequence[str] = ()) -> DataFrame:
    """Train on ``word`` and ``pos_tag``, fitting one model per group of the ``model_keys`` columns."""
    tag_counts = (
        words.selectExpr("*", _SUFFIXES_SQL)
        .groupBy(*model_keys, "ending", "pos_tag")
        .count()
    )
    suffix_tags = tag_counts.groupBy(*model_keys, "ending").agg(
        F.expr("min(struct(-count, pos_tag)).pos_tag AS predicted_tag"),
        F.sum("count").alias("support"),
    )
    return suffix_tags.filter(f"support >= {MIN_SUPPORT} OR ending = ''")


def predict(
    words: DataFrame, suffix_tags: DataFrame, model_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``predicted_tag`` to each row. Values of ``word`` must be distinct and lowercase."""
    joined = join_skewed(
        words.selectExpr("*", _SUFFIXES_SQL),
        suffix_tags,
        [*model_keys, "ending"],
        "left",
    )
    best_tag_sql = (
        "max_by(predicted_tag, length(ending)) FILTER (WHERE predicted_tag IS NOT NULL)"
    )
    return joined.groupBy(*words.columns).agg(
        F.expr(f"nvl({best_tag_sql}, '{OUT_OF_VOCABULARY_TAG}') AS predicted_tag")
    )
