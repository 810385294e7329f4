"""Tests for job configuration, the CLI and the shared workspace."""

import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from keyloom import cli, workspace
from keyloom.config import ConfigError, JobConfig
from keyloom.plans import manifests, phrases, selection
from tests.support import assert_same_rows

INVALID_CONFIGS = [
    {"max_length": 1},
    {"top_k": 0},
    {"top_k": "5"},
    {"top_k": True},
    {"metric": "Cosine"},
    {"pos_pattern": "(NOUN"},
    {"distance_threshold": float("nan")},
    {"language_code": "eng"},
    {"country_code": "U"},
    {"start": 1738368000, "end": 1738368000000},
    {"source_prefix": 1},
    {"TopK": 5},
    [],
]


@pytest.mark.parametrize("config", [*map(json.dumps, INVALID_CONFIGS), "{"])
def test_invalid_config_is_rejected(config):
    with pytest.raises(ConfigError):
        JobConfig().updated(config)


def test_config_update_overrides_only_specified_keys():
    config = manifests.DEFAULT_TABLE_CONFIG.updated('{"top_k": 5, "end": 1740000000}')
    assert (config.settings.top_k, config.settings.max_length) == (5, 10)
    assert (config.rows.start_ms, config.rows.end_ms) == (1738368000000, 1740000000000)
    assert config.recipe("feeds", "model") == config.updated("{}").recipe(
        "feeds", "model"
    )
    assert (
        config.recipe("feeds", "other")
        != config.recipe("feeds", "model")
        != JobConfig().recipe("feeds", "model")
    )


def test_invalid_job_parameters_are_rejected(spark, odd_data):
    for kwargs in ({"pattern": "NOUN)("}, {"max_length": 1}):
        with pytest.raises(ConfigError):
            phrases.find_candidates_custom_pattern(spark, odd_data, **kwargs)
    with pytest.raises(ConfigError):
        selection.cluster_phrases_by_metric(spark, odd_data, {"jaccard": 0.5})


def test_metric_aliases(spark, odd_data, expected):
    clusters_df = selection.cluster_phrases_by_metric(
        spark, odd_data, {"l2": 0.75, "l1": 3.5}
    )
    canonical_df = clusters_df.replace(
        {"l2": "euclidean", "l1": "manhattan"}, subset="metric"
    )
    assert_same_rows(canonical_df, expected("cluster_phrases_by_metric"))


def test_cli_runs_job_with_config(spark, odd_data, odd_rows, tmp_path, output):
    (config_path := tmp_path / "config.json").write_text(
        '{"language_code": "de", "country_code": null, "start": -5}'
    )
    path_args = [
        "--data",
        odd_data,
        "--output",
        output,
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["manifest_from_table", "--config", str(config_path), *path_args])
    german_rows = [
        row
        for row in odd_rows["source_texts"]
        if row[4] == "de" and None not in row[2:4]
    ]
    expected_rows = [
        (row[1], row[6], row[0], row[2])
        for row in german_rows
        if row[3] < 1751328000000
    ]
    assert_same_rows(pq.read_table(f"{tmp_path}/result"), expected_rows)


def test_cli_passes_and_validates_parameters(spark, odd_data, capsys):
    cli.main(["read_keyphrases", "--data", odd_data, "--set", "tag=only-empty"])
    assert capsys.readouterr().out.count("only-empty") == 1
    with pytest.raises(SystemExit):
        cli.main(["split_contexts", "--data", odd_data, "--set", "top_k=3"])
    assert "top_k" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["keyphrases_from_objects", "--data", odd_data])
    assert "needs --output" in capsys.readouterr().err


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "x").startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
