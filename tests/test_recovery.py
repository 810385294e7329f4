"""Check that jobs return the same rows when stages are recomputed mid-run."""

from keyloom.cli import jobs
from keyloom.operators import groups
from tests.losses import MULTI_WAVE_SETTINGS, losing_shuffles
from tests.support import assert_same_rows


def test_extraction_with_large_groups_recovers_from_shuffle_loss(
    spark, odd_data, expected, configure, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_SORTED_ROWS", 12)
    configure(MULTI_WAVE_SETTINGS)
    with losing_shuffles(spark):
        actual = jobs()["keyphrases_from_objects"](spark, odd_data).toArrow()
    assert_same_rows(actual, expected("keyphrases_from_objects"))
