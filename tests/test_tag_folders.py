"""Tests for exporting keyphrases partitioned by tag and reading them back."""

import gzip
import json
import uuid
from pathlib import Path

import pytest

from keyloom.plans import experiments
from keyloom.sources import files, layouts, published
from keyloom.sources.labels import read_valid_keyphrases
from keyloom.sources.tables import Output
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

COMPARED_COLUMNS = ["tag", "keyphrase", "score"]


def export_sample_runs(spark, output_dir, tags):
    """Export two runs of three keyphrases per tag and return the rows expected on read."""
    rows = [
        (f"{tag_index}/{run}", tag, rank, f'mühle\n"{rank}"\u2028', -rank / 7, 5)
        for tag_index, tag in enumerate(tags)
        for run in range(2)
        for rank in (10, 2, 1)
    ]
    tables = Output(spark, output_dir)
    written_df = tables[layouts.KEYPHRASES].write(
        spark.createDataFrame(rows, layouts.KEYPHRASES.schema)
    )
    published.export_tag_folders(tables)
    return written_df.select(*COMPARED_COLUMNS)


def max_tasks_per_stage(spark, action):
    """Run ``action`` and return the maximum task count across its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_round_trip_does_not_launch_one_task_per_tag(spark, output):
    def run_round_trip():
        expected_df = export_sample_runs(
            spark, output, [f"tag-{i}" for i in range(100)] + ["a/b", "", "007", None]
        )
        assert_same_rows(
            read_valid_keyphrases(spark, output).select(*COMPARED_COLUMNS), expected_df
        )

    assert max_tasks_per_stage(spark, run_round_trip) < 20


def test_exports_one_spark_readable_gzip_file_per_run(spark, output):
    expected_df = export_sample_runs(spark, output, ["mill", "a b", None])
    batch_dir = Path(output, "tag_folders/batch=000000001-builds-1")
    assert_same_rows(
        files.read_tag_folders(spark, str(batch_dir)).select(*COMPARED_COLUMNS),
        expected_df,
    )
    run_files = list((batch_dir / "tag=mill").iterdir())
    lines_by_run = [
        gzip.decompress(path.read_bytes()).splitlines() for path in run_files
    ]
    assert [
        [json.loads(line)["phrase_rank"] for line in lines] for lines in lines_by_run
    ] == [[1, 2, 10]] * 2
    run_files[0].unlink()
    with pytest.raises(Exception, match="FileNotFoundError"):
        read_valid_keyphrases(spark, output).collect()


def test_round_trip_on_jvm_only_filesystem(spark, tmp_path):
    mount = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", f"file:{tmp_path}"
    )
    expected_df = export_sample_runs(
        spark, output_dir := f"viewfs://{mount}/data/output", ["mill", "a b"]
    )
    assert_same_rows(
        read_valid_keyphrases(spark, output_dir).select(*COMPARED_COLUMNS), expected_df
    )


def test_experiment_does_not_launch_one_task_per_document(spark, tmp_path, odd_rows):
    papers = [(f"p{i}", "papers", ["mill"], ["mill"]) for i in range(100)]
    tables = {
        "token_rows": papers,
        "article_rows": [],
        "dataset_files": [],
        "word_model": odd_rows["word_model"],
    }
    data_dir = write_tables(tmp_path, **tables)

    def run_experiment():
        result_df = experiments.experiment_from_raw_datasets(spark, data_dir)
        assert_same_rows(
            result_df, [("papers", 100, 100, 100, 0, 0, 1.0, 1.0, 1.0, 1.0, 1.0)]
        )

    assert max_tasks_per_stage(spark, run_experiment) < 50


def test_large_export_shards_tag_folders_across_parent_directories(spark, output):
    tag_expr = "'tag-' || id % 30"
    tables = Output(spark, output)
    columns = (
        f"{tag_expr} corpus_id",
        f"{tag_expr} tag",
        "id phrase_rank",
        "'mill' keyphrase",
        "id score",
        "5 run_epoch",
    )
    expected_df = tables[layouts.KEYPHRASES].write(
        spark.range(100_020).selectExpr(*columns)
    )
    published.export_tag_folders(tables)
    batch_dir = Path(output, "tag_folders/batch=000000001-builds-1")
    tag_dirs = list(batch_dir.rglob("tag=*"))
    assert len(tag_dirs) == 30 and len({tag_dir.parent for tag_dir in tag_dirs}) > 20
    for actual_df in (
        read_valid_keyphrases(spark, output),
        files.read_tag_folders(spark, str(batch_dir)),
    ):
        assert_same_rows(
            *(
                df.groupBy("tag", "keyphrase").sum("score")
                for df in (actual_df, expected_df)
            )
        )
