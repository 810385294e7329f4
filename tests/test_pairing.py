"""Check that both per-tag metrics reuse a single pairing of keyphrases and references."""

import pytest

from keyloom.operators import pairing
from keyloom.plans.evaluation import tag_metrics
from tests.support import assert_same_rows


@pytest.mark.parametrize("paired_rows", [3, 100])
def test_pairing_runs_once_for_both_tag_metrics(spark, monkeypatch, paired_rows):
    monkeypatch.setattr(pairing, "MAX_PAIRED_ROWS", paired_rows)
    large_groups, calls = pairing.large_groups, []
    monkeypatch.setattr(
        pairing, "large_groups", lambda *args: calls.append(args) or large_groups(*args)
    )
    predicted = [
        ("both", "mill", -1.0),
        ("both", "cart", -2.0),
        ("both", "pond", -3.0),
        ("found", "mill", 0.0),
    ]
    gold = [
        ("both", "a", 0, "mill"),
        ("both", "a", 1, "river"),
        ("gold", "b", 0, "mill"),
    ]
    metrics_df = tag_metrics(
        spark.createDataFrame(predicted, "tag string, keyphrase string, score double"),
        spark.createDataFrame(
            gold, "tag string, object_key string, position int, gold_phrase string"
        ),
    )
    assert len(calls) == 1
    expected_rows = [
        ("both", 3, 2, 1, 2, 1, 0.5),
        ("found", 1, 0, 0, 1, 0, 0.0),
        ("gold", 0, 1, 0, 0, 1, 0.0),
    ]
    assert_same_rows(metrics_df, expected_rows)
