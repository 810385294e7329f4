"""Jobs that train, evaluate and save models using the user's own data."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.common import explode_literals, run_epoch
from keyloom.learning import reranker, tagger, word_vectors
from keyloom.learning.folds import FOLDS, assign_fold
from keyloom.models import Model
from keyloom.models.word_list import DEFAULT_DIMENSIONS
from keyloom.operators.groups import join_skewed, spread
from keyloom.session import run_in_parallel
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model, read_table
from keyloom.sources.labels import gold_phrases, read_valid_keyphrases
from keyloom.sources.tables import Output
from keyloom.workspace import materialize

__all__ = [
    "learn_keyphrase_reranker",
    "learn_pos_tagger",
    "learn_word_model",
    "learn_word_vectors",
]


def learn_pos_tagger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a spelling-based POS tagger, and return its cross-validated predictions."""
    words = spread(read_table(spark, data_dir, "word_model"))
    words = materialize(
        words.select("word", assign_fold("word").alias("fold"), "pos_tag")
    )
    Output(spark, output)[layouts.TAGGER_ENDINGS].write(tagger.train(words))
    word_folds = words.withColumnRenamed("fold", "own_fold").withColumn(
        "fold", explode_literals(range(FOLDS))
    )
    return tagger.predict(
        words, tagger.train(word_folds.filter("fold != own_fold"), ["fold"]), ["fold"]
    )


def learn_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimensions: int = DEFAULT_DIMENSIONS,
    window: int = 4,
    min_count: int = 2,
) -> DataFrame:
    """Train and save a vector for every repeated word in the source texts and text objects."""
    texts, objects = (
        read_table(spark, data_dir, name).select("text")
        for name in ("source_texts", "text_objects")
    )
    vectors = word_vectors.train(texts.union(objects), dimensions, window, min_count)
    return Output(spark, output)[layouts.WORD_VECTORS].write(vectors)


def learn_word_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a drop-in replacement for ``word_model`` from the user's own texts.

    All vectors are trained from scratch. Known words keep their POS tag, and out-of-vocabulary words are tagged by
    spelling. Known words that are missing from the texts are kept with a zero vector.
    """
    known_words = read_table(spark, data_dir, "word_model").select("word", "pos_tag")
    tables = Output(spark, output)
    vectors = learn_word_vectors(spark, data_dir, tables.folder)
    predictions = tagger.predict(
        vectors.select("word").join(known_words, "word", "left_anti"),
        tagger.train(known_words),
    )
    entries = known_words.union(predictions).join(vectors, "word", "left")
    embedding = F.coalesce(
        "embedding", F.array_repeat(F.lit(0).cast("float"), DEFAULT_DIMENSIONS)
    )
    return tables[layouts.WORD_MODEL].write(entries.withColumn("embedding", embedding))


def learn_keyphrase_reranker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Return the cross-validated probability that each stored keyphrase of a labelled tag is a gold phrase.

    Also saves a model trained on all examples, and writes a report with the model path and the ROC AUC of both the
    predicted probabilities and the original scores.
    """
    tables = Output(spark, output)
    gold = materialize(
        gold_phrases(spark, data_dir)
        .selectExpr("tag", "gold_phrase", "true AS is_gold")
        .distinct()
    )
    features = reranker.featurize(
        read_valid_keyphrases(spark, data_dir), read_model(spark, data_dir, model)
    )
    features = join_skewed(
        features,
        gold.select("tag").distinct().withColumn("fold", assign_fold("tag")),
        ["tag"],
    )
    features = features.withColumn("gold_phrase", F.lower("keyphrase")).join(
        gold, ["tag", "gold_phrase"], "left"
    )
    examples = materialize(features.fillna(False, "is_gold").drop("gold_phrase"))

    def save_final_model() -> str | None:
        if final_model := reranker.fit(examples):
            final_model.save(path := f"{tables.folder}/reranker/{time.time_ns()}")
            return path
        return None

    def evaluate() -> tuple[DataFrame, float, float]:
        columns = ["tag", "keyphrase", "fold", "score", "is_gold", "probability"]
        predictions = materialize(reranker.cross_validate(examples).select(*columns))
        auc_actions = (
            lambda name=name: reranker.area_under_curve(predictions, name)
            for name in ("score", "probability")
        )
        return predictions, *run_in_parallel(spark, *auc_actions)

    path, (predictions, score_auc, probability_auc) = run_in_parallel(
        spark, save_final_model, evaluate
    )
    fields = {
        "model_path": path,
        "score_auc": score_auc,
        "probability_auc": probability_auc,
        "run_epoch": run_epoch(),
    }
    report = predictions.agg(F.count("*").alias("examples")).withColumns(
        {name: F.lit(value) for name, value in fields.items()}
    )
    tables[layouts.RERANKER_REPORTS].write(report)
    return predictions
