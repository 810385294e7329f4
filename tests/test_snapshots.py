"""Test model snapshots using ONNX models with synthetic weights."""

import random

import numpy as np
import pytest

from keyloom.config import ConfigError
from keyloom.models.snapshots import load_snapshots
from keyloom.plans import extraction, phrases
from tests.brute_force.jobs import ExpectedResults
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows
from tests.tiny_snapshots import write_snapshots

TAGS = {
    "mill": "NOUN",
    "wheel": "NOUN",
    "river": "NOUN",
    "old": "ADJ",
    "turns": "VERB",
    "the": "DET",
    "7": "NUM",
}
WORDPIECE_TAGS = {".": "PUNCT", "(": "PUNCT", ")": "PUNCT", "##ly": "ADV"}


@pytest.fixture
def vectors():
    return np.random.default_rng(0).integers(-512, 512, (len(TAGS), 32)) / 256


@pytest.fixture
def snapshots(spark, tmp_path, vectors):
    """Write model snapshots with a six-token input limit so that most texts span multiple windows."""
    padded_vectors = np.pad(vectors, ((0, len(WORDPIECE_TAGS)), (0, 0)))
    write_snapshots(
        spark,
        f"{tmp_path}/snapshots",
        TAGS | WORDPIECE_TAGS,
        padded_vectors,
        max_tokens=6,
    )
    return f"{tmp_path}/snapshots"


def test_snapshot_keyphrases_match_word_list_model(spark, tmp_path, vectors, snapshots):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices([*TAGS, "Mill", "(river)", "wheel."], k=40))
        for _ in range(12)
    ]
    texts += [None, "", "."]
    data = write_tables(
        tmp_path,
        text_objects=[
            (f"d/documents/id={n % 3}/{n}", text, moment(0))
            for n, text in enumerate(texts)
        ],
        word_model=[
            (*entry, vector) for entry, vector in zip(TAGS.items(), vectors.tolist())
        ],
    )
    result = extraction.keyphrases_with_pretrained_models(spark, data, snapshots)
    assert_same_rows(result, ExpectedResults(data).keyphrases_from_objects())


def test_every_subword_is_tagged(spark, tmp_path, snapshots):
    data = write_tables(
        tmp_path,
        stored_keyphrases=[
            ("t", "f", phrase, 0.0, 0) for phrase in ("oldly " * 4 + "mill", "")
        ],
    )
    tagged_df = phrases.tag_phrases(
        spark, data, model=load_snapshots(spark, snapshots)
    ).select("tags")
    assert_same_rows(tagged_df, [("ADJADV" * 4 + "NOUN",), ("",)])


def test_language_without_tagger_raises_config_error(spark, odd_data, snapshots):
    with pytest.raises(ConfigError, match="no tagger for 'de'"):
        extraction.keyphrases_with_pretrained_models(
            spark, odd_data, snapshots, config='{"language_code": "de"}'
        )


def test_fingerprint_changes_only_for_different_snapshot_files(
    spark, tmp_path, vectors, snapshots
):
    write_snapshots(spark, f"{tmp_path}/other", TAGS, vectors)
    original, reloaded, other = (
        load_snapshots(spark, path).fingerprint
        for path in (snapshots, snapshots, f"{tmp_path}/other")
    )
    assert original == reloaded != other
