"""Evaluate trained models on held-out data."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from keyloom.learning import reranker, tagger
from keyloom.models import WordListModel
from keyloom.plans import extraction, training
from keyloom.sources import layouts
from keyloom.sources.inputs import read_model
from keyloom.sources.labels import read_valid_keyphrases
from keyloom.sources.tables import Output
from tests.brute_force.jobs import grouped
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows


def fold(text):
    return sum(map(ord, text)) % 5


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_tagger_beats_majority_baseline_and_tags_unknown_words(
    spark, sample_data, output
):
    rows = training.learn_pos_tagger(spark, sample_data, output).collect()
    baseline = max(Counter(row.pos_tag for row in rows).values()) / len(rows)
    assert np.mean([row.pos_tag == row.predicted_tag for row in rows]) > baseline + 0.15
    unknown_words_df = spark.createDataFrame(
        [("xqxation",), ("xqxful",), ("",)], "word string"
    )
    tagged_df = tagger.predict(
        unknown_words_df, Output(spark, output)[layouts.TAGGER_ENDINGS].read()
    )
    assert_same_rows(tagged_df, [("xqxation", "NOUN"), ("xqxful", "ADJ"), ("", "NOUN")])


@pytest.mark.parametrize(("others", "predicted"), [([], "NOUN"), (["b😀"], "ADJ")])
def test_tagger_excludes_held_out_fold_from_training(
    spark, tmp_path, others, predicted
):
    tags = {
        **dict.fromkeys(["a😀", "f😀", "k😀"], "VERB"),
        **dict.fromkeys(others, "ADJ"),
    }
    data = write_tables(
        tmp_path, word_model=[(word, tag, [0.0] * 32) for word, tag in tags.items()]
    )
    expected_rows = [
        (word, fold(word), tag, predicted if tag == "VERB" else "VERB")
        for word, tag in tags.items()
    ]
    assert_same_rows(training.learn_pos_tagger(spark, data), expected_rows)


def test_word_embeddings_cluster_by_topic(spark, tmp_path, odd_rows):
    rng = random.Random(0)
    topics = [[f"topic{topic}word{word}" for word in range(8)] for topic in range(24)]
    texts = [
        ". ".join("The " + " ".join(rng.choices(words, k=6)) for _ in range(20))
        for words in topics * 3
    ]
    objects = [
        (str(index), text, moment(0))
        for index, text in enumerate([*texts, None, "once. alone. Alone!"])
    ]
    data = write_tables(
        tmp_path,
        text_objects=objects,
        source_texts=[],
        word_model=odd_rows["word_model"],
    )

    model_df = training.learn_word_model(spark, data)
    vocab = {row.word: row for row in model_df.collect()}
    assert (
        "once" not in vocab
        and not any(vocab["alone"].embedding)
        and vocab["the"].pos_tag == "DET"
    )
    assert vocab["slowly"].pos_tag == "ADV" and not any(vocab["slowly"].embedding)
    vectors = np.array([vocab[word].embedding for words in topics for word in words])
    norms = np.linalg.norm(vectors, axis=1)
    assert np.linalg.norm(vocab["the"].embedding) < norms.min() / 5
    nearest = np.argsort(vectors @ vectors.T / np.outer(norms, norms), axis=1)[:, -2]
    assert np.mean(nearest // 8 == np.arange(len(vectors)) // 8) > 0.95
    keyphrases_df = extraction.keyphrases_per_document(
        spark, data, model=WordListModel(model_df)
    )
    assert keyphrases_df.select("object_key").distinct().count() == len(texts)


def test_reranker_beats_baseline_auc_and_can_be_reloaded(spark, sample_data, output):
    result_pdf = training.learn_keyphrase_reranker(
        spark, sample_data, output
    ).toPandas()
    aucs = [
        area_under_curve(result_pdf[column], result_pdf.is_gold)
        for column in ("score", "probability")
    ]
    assert aucs[1] > aucs[0] and result_pdf.probability.mean() == pytest.approx(
        result_pdf.is_gold.mean(), abs=0.03
    )
    [report] = Output(spark, output)[layouts.RERANKER_REPORTS].read().collect()
    assert [report.score_auc, report.probability_auc] == pytest.approx(aucs, abs=0.005)
    features_df = reranker.featurize(
        read_valid_keyphrases(spark, sample_data), read_model(spark, sample_data)
    )
    predictions_df = reranker.predict(
        features_df, LogisticRegressionModel.load(report.model_path)
    )
    assert predictions_df.where("probability BETWEEN 0 AND 1").count() > len(result_pdf)


def test_reranker_labels_edge_case_rows(spark, odd_data, expected):
    gold = grouped((tag, phrase) for tag, _, phrase in expected("read_references"))
    scores = grouped(
        ((tag, phrase), score)
        for tag, _, phrase, score in expected("read_keyphrases")
        if tag in gold
    )
    expected_rows = [
        (tag, phrase, fold(tag), max(values), phrase.lower() in gold[tag])
        for (tag, phrase), values in scores.items()
    ]
    rows = collect_rows(training.learn_keyphrase_reranker(spark, odd_data))
    assert_same_rows([row[:5] for row in rows], expected_rows)
    assert all(0 <= row[5] <= 1 for row in rows)
