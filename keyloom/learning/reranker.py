"""Logistic regression reranker that predicts gold keyphrases from lexical, score and frequency features."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.config import Settings, setting_columns
from keyloom.functions.text import words
from keyloom.learning.folds import FOLDS
from keyloom.models import Model
from keyloom.operators import encoding
from keyloom.operators.groups import join_skewed
from keyloom.session import run_in_parallel

# No feature depends on the gold labels, so all folds can share one feature table.
FEATURES = (
    "level",
    "asinh(score)",
    "level - tag_mean",
    "level - tag_best",
    "ln(tag_phrases)",
    "ln(sightings)",
    "ln(phrase_tags)",
    "ln(1 + word_count)",
    "word_count = 1",
    "word_count > 3",
    "known_words = word_count",
    "matches_pattern",
    "contains(tags, 'PUNCT')",
    "keyphrase != lower(keyphrase)",
    "keyphrase != trim(keyphrase)",
)


def featurize(keyphrases: DataFrame, model: Model) -> DataFrame:
    """Return the max ``score`` and the ``features`` per distinct ``tag`` and ``keyphrase`` of a materialized input."""
    pairs = keyphrases.groupBy("tag", "keyphrase").agg(
        F.max("score").alias("score"), F.count("*").alias("sightings")
    )
    # Squash scores with tanh so that an outlier cannot dominate the fit.
    pairs = pairs.withColumn("level", F.expr("tanh(score / 10)"))
    tag_stats = pairs.groupBy("tag").agg(
        F.avg("level").alias("tag_mean"),
        F.max("level").alias("tag_best"),
        F.count("*").alias("tag_phrases"),
    )
    phrases = pairs.groupBy("keyphrase").agg(F.count("*").alias("phrase_tags"))
    phrases = encoding.with_vectors(phrases, "keyphrase", model).drop("unit_vector")
    phrases = phrases.select(
        "*", *setting_columns(Settings(), "language_code", "pos_pattern")
    )
    phrases = encoding.with_tags(phrases, "keyphrase", model).withColumn(
        "word_count", F.size(words("keyphrase"))
    )
    enriched = join_skewed(
        join_skewed(pairs, tag_stats, ["tag"]), phrases, ["keyphrase"]
    )
    features = array_to_vector(
        F.array(*(F.expr(f"nvl(double({feature}), 0)") for feature in FEATURES))
    )
    return enriched.select("tag", "keyphrase", "score", features.alias("features"))


def fit(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a classifier for ``is_gold``, or return None if the training set is empty."""
    if examples.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, tol=1e-4, maxIter=50
    )
    return estimator.fit(examples.selectExpr("features", "double(is_gold) AS label"))


def predict(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the ``probability`` of being a gold phrase, defaulting to 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn("probability", F.lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def cross_validate(examples: DataFrame) -> DataFrame:
    """Return out-of-fold predictions for materialized examples, split by their ``fold`` column."""

    def predict_fold(fold: int) -> DataFrame:
        return predict(
            examples.filter(f"fold = {fold}"), fit(examples.filter(f"fold != {fold}"))
        )

    predictions = run_in_parallel(
        examples.sparkSession, *(partial(predict_fold, fold) for fold in range(FOLDS))
    )
    return reduce(lambda acc, df: acc.union(df), predictions)


def area_under_curve(df: DataFrame, score_column: str) -> float:
    """Compute the ROC AUC of ``score_column`` against the ``is_gold`` label."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_column, labelCol="label"
    ).evaluate(df.selectExpr(score_column, "double(is_gold) AS label"))
