"""Tests that candidate search memory usage does not grow with batch size."""

import numpy as np
import pyarrow as pa

from keyloom.config import Settings
from keyloom.functions import arrow
from keyloom.models.word_list import Lexicon
from keyloom.operators import candidates, metrics
from keyloom.sources.inputs import read_model
from tests.support import collect_rows


def test_ngram_search_does_not_copy_entire_batch():
    lexicon = Lexicon(
        pa.array([{"word": "mill", "pos_tag": "NOUN", "embedding": [1.0, 0.0]}]), 2
    )
    texts = pa.array([[f"mill {'x' * 4000}"]] * 5000)
    rules = {"max_length": np.full(5000, 10), "pos_pattern": [""] * 5000}
    batch = pa.record_batch({"contexts": texts, "segments": texts, **rules})
    baseline_bytes = pa.total_allocated_bytes()
    samples = [
        (len(chunk), pa.total_allocated_bytes() - baseline_bytes)
        for chunk, _ in candidates._find_ngrams_in_batch(batch, lexicon, True)
    ]
    assert (
        sum(num_rows for num_rows, _ in samples) == 5000
        and max(size for _, size in samples) < batch.nbytes / 5
    )


def test_corpus_aggregation_returns_only_totals():
    lexicon = Lexicon(
        pa.array([{"word": "mill", "pos_tag": "NOUN", "embedding": [1.0, 0.0]}]), 2
    )
    document = {
        "contexts": ["mill mill"],
        "segments": ["mill mill"],
        "parts": 1,
        "max_length": 10,
        "pos_pattern": "",
    }
    corpus = pa.record_batch(
        {
            "corpus": ["a"],
            **{name: [[value] * 5000] for name, value in document.items()},
        }
    )
    totals = candidates._aggregate_corpora(corpus, ["corpus"], lexicon)
    assert collect_rows(totals) == [
        ("a", 1, "mill", 10_000, 1.0),
        ("a", 2, "mill mill", 5000, 1.0),
    ]


def test_batch_size_for_small_corpora_is_bounded(spark, odd_data, monkeypatch):
    map_batches = arrow.map_batches
    max_batch_bytes = []
    model = read_model(spark, odd_data)

    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def map_batches_spy(df, *args):
        max_batch_bytes.append(
            max(collect_rows(df.mapInArrow(measure_batch_sizes, "size bigint")))[0]
        )
        return map_batches(df, *args)

    monkeypatch.setattr(arrow, "map_batches", map_batches_spy)
    for num_corpora in (500, 1500):
        manifest = spark.range(num_corpora).selectExpr(
            "id", "1 part", "1 position", "repeat('x', 48000) || id AS text"
        )
        metrics.manifest_totals(manifest, ["id"], model, Settings())
    assert max_batch_bytes[1] < 1.3 * max_batch_bytes[0]
