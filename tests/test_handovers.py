"""Tests for chaining jobs, where one job's output directory is the next job's input."""

import pyarrow.parquet as pq
import pytest

from keyloom import cli
from keyloom.config import ConfigError
from keyloom.plans import counting, experiments, runs, stages
from keyloom.sources import files, layouts
from keyloom.sources.tables import Output
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_rows

PAPERS = [
    ("p 1", "papers", ["mill"], ["mill", "river"]),
    ("p2", "papers", ["cart"], ["cart"]),
]


@pytest.fixture
def raw_data(tmp_path, odd_rows):
    tables = {
        "token_rows": PAPERS,
        "article_rows": [],
        "dataset_files": [],
        "word_model": odd_rows["word_model"],
    }
    return write_tables(tmp_path / "raw", **tables)


def test_cli_chains_ingest_extract_and_evaluate(spark, tmp_path, raw_data, output):
    cli.main(["ingest_token_datasets", "--data", raw_data, "--output", output])
    cli.main(
        [
            "keyphrases_from_objects",
            "--data",
            output,
            "--data",
            raw_data,
            "--output",
            output,
        ]
    )
    cli.main(
        [
            "evaluate_exact_match",
            "--data",
            output,
            "--output",
            output,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert [row[:5] for row in collect_rows(pq.read_table(tmp_path / "result"))] == [
        ("papers", 2, 2, 0, 1)
    ]


def test_experiment_stages_run_separately_and_can_be_rerun(spark, raw_data, output):
    with pytest.raises(ConfigError, match="earlier stages"):
        experiments.experiment_from_raw_datasets(
            spark, raw_data, output, stage="extract"
        )
    for stage in ("ingest", "extract", "extract", "evaluate"):
        result_df = experiments.experiment_from_raw_datasets(
            spark, raw_data, output, stage=stage
        )
    assert_same_rows(
        result_df, [("papers", 2, 2, 2, 0, 1, 1.0, 2 / 3, 0.8, 10 / 14, 1.0)]
    )
    assert (
        Output(spark, output)[layouts.EXPERIMENT_METRICS]
        .read()
        .first()
        .settings["top_k"]
        == "100"
    )
    first_export = files.read_tag_folders(
        spark, f"{output}/tag_folders/batch=000000001-builds-1"
    )
    assert_same_rows(
        first_export.select("tag", "keyphrase"),
        [("papers-_702031", "mill"), ("papers-p2", "cart")],
    )


def test_per_part_map_stage_is_idempotent_and_matches_full_run(
    spark, odd_data, expected, output
):
    def run_stage(stage, part=None):
        return stages.build_corpora_in_stages(
            spark, odd_data, output, stage=stage, part=part
        )

    run_stage("manifest")
    for part in (4, 2, 1, 3, 2):
        run_stage("map", part)
    assert_same_rows(
        counting.reduce_ngram_partials(spark, output, output),
        expected("compute_ngram_metrics"),
    )
    run_stage("score")
    assert_same_rows(run_stage("select"), expected("build_corpora_in_stages"))
    assert_same_rows(
        runs.read_keyphrases(spark, output), expected("keyphrases_from_objects")
    )
