"""Tests for file-based sources and output table semantics."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyloom import filesystem
from keyloom.plans import counting, ingest, manifests, runs
from keyloom.sources import files, tables
from keyloom.sources.labels import read_valid_keyphrases
from keyloom.sources.tables import Layout, Table
from tests.support import assert_same_rows

LAYOUT = Layout(
    "things", "name string, size int", "json", key=("name",), lookup_by=("name",)
)


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_builds_manifest_from_text_file_directory(spark, tmp_path):
    # The last file is deliberately invalid UTF-8.
    contents = {
        "id=1/a b+c%20.txt": "é\r\n".encode(),
        "id=1/sub/empty.txt": b"",
        "id=1/plain.gz": b"not packed",
    }
    contents |= {
        "id=2/_a.txt": b"a",
        "id=2/.b.txt": b"b",
        "id=2/_dir/c.txt": b"c",
        "id=3/bad.txt": b"\xff",
    }
    for name, content in contents.items():
        write_file(tmp_path / "my data/text_objects/news/documents" / name, content)
    manifest_df = manifests.manifest_from_objects(spark, str(tmp_path / "my data"))
    expected_rows = [
        (f"news-{name[3]}", 4, f"news/documents/{name}", contents[name].decode())
        for name in [*contents][:-1]
    ]
    assert_same_rows(manifest_df, expected_rows)


def test_spark_fallback_reads_all_files_or_raises(spark, tmp_path, monkeypatch):
    def failing_open_store(uri):
        raise OSError(f"no client for {uri}")

    monkeypatch.setattr(files, "open_store", failing_open_store)
    write_file(tmp_path / "sub/a b+.txt", b"a")
    assert_same_rows(
        files.read_whole_files(spark, str(tmp_path)).drop("modified_at"),
        [("sub/a b+.txt", b"a")],
    )
    write_file(tmp_path / "_hidden.txt", b"b")
    with pytest.raises(OSError, match="1 files"):
        files.read_whole_files(spark, str(tmp_path))


def test_ingests_documents_and_keys_from_dataset_directory(spark, tmp_path):
    for name, content in {
        "docs/a.1.txt": b"x\r\ny",
        "docs/_b.txt": b"",
        "keys/a.1.key": b"one\ntwo words",
    }.items():
        write_file(tmp_path / "dataset_files" / name, content)
    documents_df = ingest.ingest_document_files(spark, str(tmp_path)).select(
        "document_id", "text"
    )
    assert_same_rows(documents_df, [("a.1", "x\ny"), ("_b", "")])
    assert_same_rows(
        ingest.ingest_key_files(spark, str(tmp_path)), [("a.1", ["two words"])]
    )


def test_tag_folder_round_trip_matches_source_table(
    spark, tmp_path, odd_data, expected
):
    files.write_tag_folders(
        read_valid_keyphrases(spark, odd_data), f"{tmp_path}/stored_keyphrases"
    )
    assert_same_rows(
        runs.read_keyphrases(spark, str(tmp_path)), expected("read_keyphrases")
    )
    assert runs.read_keyphrases(spark, str(tmp_path), "absent").collect() == []


def test_reduces_partials_partitioned_by_ngram_length(spark, tmp_path):
    for metric, values in (("freq", [2**31, 1, 0]), ("contrib", [0.25, 0.5, None])):
        lines = "".join(
            json.dumps({"ngram": "old mill", metric: value}) + "\n" for value in values
        )
        write_file(
            tmp_path / f"{metric}_partials/corpus_id=007/ngram_len=2/part.gz",
            gzip.compress(lines.encode()),
        )
    assert_same_rows(
        counting.reduce_ngram_partials(spark, str(tmp_path)),
        [("007", 2, "old mill", 2**31 + 1, 0.75)],
    )


def test_write_upserts_by_key_and_is_idempotent_per_label(spark, output, monkeypatch):
    def make_df(*rows):
        return spark.createDataFrame(rows, LAYOUT.schema)

    monkeypatch.setattr(tables, "MAX_LIVE_BATCHES", 2)
    table = Table(spark, output, LAYOUT)
    assert table.read().collect() == table.lookup("a").collect() == []
    table.write(make_df(("a", 1), ("a", 2), ("b", 3), ("", 4)), "first")
    table.write(make_df(("a", 5)), replacing=make_df(("b", 0)))
    assert_same_rows(table.read(), [("a", 5), ("", 4)])
    assert table.lookup("b").collect() == []

    table.write(make_df(("a", 5), ("b", 6)))
    assert table.labels()[-1] == "snapshot"
    table.write(make_df(("a", 7)), "first")
    assert_same_rows(table.read(), [("a", 5), ("b", 6), ("", 4)])
    assert_same_rows(table.lookup(""), [("", 4)])


@pytest.mark.parametrize("wanted", [[], [2, 7], [1, 3, 4, 8, 11]])
def test_data_skipping_returns_all_matching_rows(spark, output, monkeypatch, wanted):
    monkeypatch.setattr(tables, "MAX_FILTER_VALUES", 3)
    table = Table(
        spark,
        output,
        Layout("numbers", "id bigint, version int", key=("id",), sort_by="id"),
    )
    table.write(spark.range(10).selectExpr("id", "1 AS version"))
    table.write(spark.range(4, 8).selectExpr("id", "2 AS version"))
    matching_df = table.read_matching(
        spark.createDataFrame([(key,) for key in wanted], "id bigint")
    )
    assert_same_rows(
        matching_df, [(key, 1 + (4 <= key < 8)) for key in wanted if key < 10]
    )


def test_small_batch_reads_and_compacts_only_affected_buckets(
    spark, output, monkeypatch
):
    def sum_sizes(df):
        return df.groupBy("id").agg(F.sum("size").alias("size"))

    monkeypatch.setattr(tables, "MAX_LIVE_BATCHES", 2)
    table = Table(
        spark,
        output,
        Layout("counts", "id bigint, size bigint", key=("id",), lookup_by=("id",)),
    )
    spark.conf.set(tables.BUCKETS_SETTING, "16")
    table.merge(spark.range(200).selectExpr("id", "1 AS size"), sum_sizes)
    spark.conf.unset(tables.BUCKETS_SETTING)
    table.write(table.read().limit(0), replacing=spark.range(100, 200))
    for _ in range(3):
        table.merge(spark.range(7, 8).selectExpr("id", "1 AS size"), sum_sizes)

    [snapshot_bucket] = Path(table.folder).glob("*-snapshot/buckets=16/bucket=*")
    input_files = table.read_matching(spark.range(7, 8)).inputFiles()
    assert len(input_files) == 2 and all(
        f"/{snapshot_bucket.name}/" in path for path in input_files
    )
    assert_same_rows(table.read(), [(key, 4 if key == 7 else 1) for key in range(100)])


def test_append_only_table_does_not_list_buckets_before_latest_snapshot(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_BATCHES", 2)
    table = Table(spark, output, Layout("log", "id bigint", lookup_by=("id",)))
    original_glob = filesystem.glob
    listed_paths = []
    for start in range(0, 300, 50):
        table.write(spark.range(start, start + 50))
    monkeypatch.setattr(
        filesystem,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    assert_same_rows(table.read(), spark.range(300))
    assert (
        len(
            {
                path.partition("/buckets=")[0]
                for path in listed_paths
                if "/bucket=" in path
            }
        )
        == 2
    )


def test_uncommitted_write_leaves_table_unchanged(spark, output, stop_once):
    table = Table(spark, output, LAYOUT)
    initial_df = spark.createDataFrame([("a", 1)], LAYOUT.schema)
    table.write(initial_df)
    stop_once("things")
    with pytest.raises(InterruptedError):
        table.write(
            initial_df.selectExpr("'b' AS name", "size"), "second", replacing=initial_df
        )
    table.write(initial_df.selectExpr("'c' AS name", "size"), "second")
    assert_same_rows(table.read(), [("a", 1), ("c", 1)])
