"""Tests for custom models, which use a different plan from the word list model but must give the same results."""

import json
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from keyloom.cli import jobs
from keyloom.models import CustomModel
from keyloom.models.base import GuardedModel
from keyloom.models.word_list import Lexicon
from keyloom.sources import layouts
from keyloom.sources.tables import Output
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def whole_phrase_model(odd_rows):
    """Wrap the edge-case word list in a CustomModel with a phrase-level encoder and tagger."""
    entries = pa.array(
        [
            dict(zip(("word", "pos_tag", "embedding"), row))
            for row in odd_rows["word_model"]
        ]
    )

    def load_encoder():
        return lambda texts: 3 * Lexicon(entries, 32).encode(pa.array(texts))

    def load_tagger():
        return (
            lambda phrases: Lexicon(entries, 32)
            .tag(pa.array(phrases), None)
            .to_pylist()
        )

    return CustomModel(
        load_encoder, dict.fromkeys(["en", "EN", "de", "en ", "😀😀"], load_tagger)
    )


@pytest.mark.parametrize(
    "name",
    [
        "candidate_contributions",
        "find_candidates_custom_pattern",
        "keyphrases_by_locale",
        "run_corpus_requests",
        "stream_daily_candidates",
        "stream_document_keyphrases",
    ],
)
def test_custom_model_matches_word_list_results(
    spark, odd_data, expected, whole_phrase_model, name
):
    assert_same_rows(
        jobs()[name](spark, odd_data, model=whole_phrase_model), expected(name)
    )


@pytest.mark.parametrize(
    "language, wanted",
    [("de", ("NOUN", True)), ("fr", ("ADV", False)), ("es", (None, False))],
)
def test_tagger_is_selected_by_language(spark, odd_data, language, wanted):
    def load_tagger(tag):
        return lambda phrases: [tag] * len(phrases)

    model = CustomModel(
        lambda: np.ones,
        {"de": partial(load_tagger, "NOUN"), "fr": partial(load_tagger, "ADV")},
    )
    tagged_df = jobs()["tag_phrases"](spark, odd_data, language, model)
    assert_same_rows(tagged_df.drop("phrase").distinct(), [wanted])


@pytest.fixture
def fragile_data(tmp_path, odd_rows):
    texts = {
        "sound": "mill",
        "untaggable": "mill. wheel",
        "unencodable": "mill. cart",
        "long": "mill " * 12,
    }
    request_bodies = {
        name: {"CorpusName": name, "SourcePrefix": name} for name in texts
    }
    request_bodies["long"]["PosPattern"] = "([A-Z]+)+ADP$|NOUN$"
    request_bodies["runaway"] = {
        **request_bodies["long"],
        "PosPattern": r"(?:(.+)|(.+)|(.+))*(?<=\d)\1\2\3",
    }
    return write_tables(
        tmp_path / "data",
        text_objects=[(*pair, moment(0)) for pair in texts.items()],
        corpus_requests=[
            (name, moment(0), json.dumps(body)) for name, body in request_bodies.items()
        ],
        source_texts=[],
        word_model=odd_rows["word_model"],
    )


@pytest.fixture
def fragile_model():
    def make_loader(failing_word, prediction):
        def predict(texts):
            if any(failing_word in text for text in texts):
                raise ValueError(f"no {failing_word}")
            return [prediction] * len(texts)

        return lambda: predict

    return CustomModel(make_loader("cart", [1.0]), {"en": make_loader("wheel", "NOUN")})


def failures(spark, output):
    return dict(
        collect_rows(
            Output(spark, output)[layouts.REGISTRY]
            .read()
            .select("corpus_id", "build.reason")
            .dropna()
        )
    )


def test_catastrophic_backtracking_does_not_fail_other_requests(
    spark, fragile_data, output
):
    result_df = jobs()["run_corpus_requests"](spark, fragile_data, output).filter(
        "corpus_id IN ('sound', 'long')"
    )
    assert_same_rows(result_df.select("state", "keyphrases"), [("READY", ["mill"])] * 2)
    [(corpus_id, reason)] = failures(spark, output).items()
    assert corpus_id == "runaway" and "too many steps" in reason


def test_model_error_fails_only_affected_texts(
    spark, fragile_data, fragile_model, output
):
    expected_errors = {
        "untaggable": "ValueError: no wheel",
        "unencodable": "ValueError: no cart",
    }
    jobs()["run_corpus_requests"](spark, fragile_data, output, fragile_model)
    assert failures(spark, output) == {
        **expected_errors,
        "runaway": "yields no keyphrase",
    }
    streamed_df = jobs()["stream_document_keyphrases"](
        spark, fragile_data, output, model=fragile_model
    )
    expected_rows = [
        ("sound", "READY", ["mill"]),
        *((key, "FAILED", []) for key in expected_errors),
    ]
    assert_same_rows(streamed_df.filter("object_key != 'long'"), expected_rows)
    stored_df = Output(spark, output)[layouts.OBJECT_KEYPHRASES].read()
    assert (
        dict(collect_rows(stored_df.select("object_key", "reason").dropna()))
        == expected_errors
    )


def test_guarded_model_propagates_memory_error():
    def raise_memory_error(batch, loaded_model):
        raise MemoryError

    stub_model = SimpleNamespace(
        map_batches=lambda batch, text, run, schema: list(run(batch, None))
    )
    with pytest.raises(MemoryError):
        GuardedModel(stub_model).map_batches(
            pa.record_batch({"text": ["mill"]}), None, raise_memory_error, StructType()
        )


def test_model_load_error_fails_job(spark, fragile_data):
    missing_model = CustomModel(
        partial(open, "/no/such/model"), {"en": partial(open, "/no/such/model")}
    )
    with pytest.raises(Exception, match="could not be loaded"):
        jobs()["keyphrases_per_document"](spark, fragile_data, model=missing_model)
