"""Tests for paginated file listing and streaming from file stores."""

import datetime
import os
import random
import tracemalloc
from bisect import bisect_right
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from keyloom.cli import jobs
from keyloom.plans import ingest
from keyloom.sources import files, layouts, stores
from keyloom.sources.stores import S3Store, ListingEntry, FileStore, open_store
from keyloom.sources.tables import Output
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows

PATHS = ["a", "ab/_c", "ab/.d", "ab/e/f g", "ab/e/é+%20", "abc", "b/_dir/x", "b/.x.crc"]
PATHS += [f"flat/{index}" for index in range(40)]
PREFIXES = [
    "",
    "a",
    "ab/",
    "ab/e/f",
    "flat/1",
    "a/",
    "absent/x",
    "ab//",
    "../",
    "ab/../b/",
    "/ab",
]


def write_file(base_dir, path, content=b"", modified_at=moment(0)):
    target = Path(base_dir, path)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content)
    os.utime(target, (modified_at.timestamp(),) * 2)


class FakePaginatedBucket:
    """Fake S3 client that lists the given keys. Every fifth page is empty, as S3 pages can be after many deletions."""

    def __init__(self, keys):
        self._keys, self.requests = sorted(keys), 0

    def list_objects_v2(self, Bucket, Prefix, StartAfter, ContinuationToken=None):
        self.requests += 1
        if self.requests % 5 == 0:
            return {"IsTruncated": True, "NextContinuationToken": StartAfter}
        remaining_keys = [
            key
            for key in self._keys[bisect_right(self._keys, StartAfter) :]
            if key.startswith(Prefix)
        ]
        contents = [
            {"Key": key, "Size": len(key), "LastModified": moment(0)}
            for key in remaining_keys[:7]
        ]
        return {"IsTruncated": len(remaining_keys) > 7, "Contents": contents}


def shares(store, prefix=""):
    """Return the file paths under a prefix, grouped by listing shard."""
    pending, paths_by_shard = [ListingEntry("")], []
    while pending:
        entries = list(store.list_share(pending.pop(), prefix))
        pending += [entry for entry in entries if entry.size is None]
        paths_by_shard.append(
            [entry.file_path for entry in entries if entry.size is not None]
        )
    return paths_by_shard


@pytest.mark.parametrize("share", [1, 5, 1000])
def test_all_store_types_list_each_file_under_prefix_once(tmp_path, monkeypatch, share):
    monkeypatch.setattr(stores, "SHARE_ENTRIES", share)
    for path in PATHS:
        write_file(tmp_path / "store", path)
    write_file(tmp_path / "store", ".a.crc", b"crc\0")
    bucket = FakePaginatedBucket(
        [f"store/{path}" for path in [*PATHS, "ab/"]] + ["other", "store2/a"]
    )
    backends = [
        open_store(f"file:{tmp_path}/store"),
        S3Store(None, "bucket/store", bucket),
    ]
    for store in [*backends, FileStore(fs.LocalFileSystem(), f"{tmp_path}/store")]:
        for prefix in PREFIXES:
            assert sorted(sum(shares(store, prefix), [])) == sorted(
                path for path in PATHS if path.startswith(prefix)
            )


@pytest.mark.parametrize(
    "name", ["{number:06d}.txt", "{random:032x}", "same/long/start/{number}/ü"]
)
def test_flat_bucket_listing_is_sharded_by_key_range(monkeypatch, name):
    monkeypatch.setattr(stores, "SHARE_ENTRIES", 140)
    rng = random.Random(0)
    keys = [
        name.format(number=index, random=rng.getrandbits(128)) for index in range(3000)
    ]
    store = S3Store(None, "bucket", FakePaginatedBucket(keys))
    assert (
        sum(entry.size is None for entry in store.list_share(ListingEntry(""), "")) >= 8
    )
    paths_by_shard = shares(store)
    assert (
        sorted(sum(paths_by_shard, [])) == sorted(keys)
        and max(map(len, paths_by_shard)) <= 140
    )


def test_flat_directory_listing_uses_constant_memory(tmp_path):
    peak_bytes = []
    for num_files in (2000, 20_000):
        for index in range(num_files):
            (tmp_path / f"{index:040d}").touch()
        tracemalloc.start()
        assert (
            sum(
                1
                for _ in open_store(f"file:{tmp_path}").list_share(ListingEntry(""), "")
            )
            == num_files
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peak_bytes[1] < peak_bytes[0] + 10_000


def test_reads_all_files_across_pages_and_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PAGE_FILES", 700)
    paths = PATHS + [f"flat/x{index}" for index in range(stores.SHARE_ENTRIES)]
    for path in paths:
        write_file(tmp_path, path, path.encode())
    files_df = files.read_whole_files(spark, str(tmp_path)).drop("modified_at")
    assert_same_rows(files_df, zip(paths, map(str.encode, paths)))


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("backfill_objects", "ingest_events"),
        ("stream_document_keyphrases", "object_keyphrases"),
    ],
)
def test_file_and_table_sources_match_after_restart(
    spark, tmp_path, odd_rows, stop_once, name, last_table
):
    """The last object deliberately contains invalid UTF-8."""
    keys = [
        "news/documents/id=1/m.txt",
        "news/documents/id=1/_a.txt",
        ".hidden",
        "_dir/empty",
        "a b+%41",
        "z",
        "bad",
    ]
    texts = ["old mill", "wheel", "cart", "", "river\r\n", "mill", None]
    objects = list(zip(keys, texts, map(moment, range(70, 0, -10))))
    table_dir = write_tables(
        tmp_path / "table", text_objects=objects, word_model=odd_rows["word_model"]
    )
    files_dir = write_tables(tmp_path / "folder", word_model=odd_rows["word_model"])

    def write_and_run(new_objects):
        for key, text, modified_at in new_objects:
            write_file(
                f"{files_dir}/text_objects",
                key,
                b"\xff" if text is None else text.encode(),
                modified_at,
            )
        return jobs()[name](spark, files_dir, f"{tmp_path}/output", max_files=3)

    write_and_run(objects[:2])
    stop_once(last_table)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        write_and_run([*objects[2:], (keys[0], "overwritten too late", moment(99))])
    assert_same_rows(write_and_run([]), jobs()[name](spark, table_dir))


def test_out_of_order_replay_matches_batch_ingest(
    spark, tmp_path, odd_rows, output, stop_once
):
    rows = [
        row
        for row in odd_rows["dataset_files"]
        if not {"", ".", ".."}.intersection(row[0].split("/"))
    ]
    rows += [
        ("docs/_first.txt", b"a", moment(0)),
        ("keys/.hidden.key", b"", moment(0)),
        ("_SUCCESS", b"", moment(0)),
    ]
    table_dir = write_tables(tmp_path / "table", dataset_files=rows)
    batch_dir = f"{tmp_path}/batch"
    versions = [row for row in rows if b"new" in row[1] and b'"t1"' in row[1]]
    stream_output = Output(spark, output)
    latest_topics = max(versions, key=lambda row: (row[2], row[0]))

    def write_and_run(new_files):
        for row in new_files:
            write_file(tmp_path / "dataset_files", *row)
        return jobs()["replay_file_store"](spark, str(tmp_path), output)

    write_and_run([latest_topics])
    stop_once("gold")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        write_and_run(rows)
    log_df = write_and_run([])
    assert_same_rows(log_df, jobs()["replay_file_store"](spark, table_dir))
    for ingest_job in (
        ingest.ingest_document_files,
        ingest.ingest_key_files,
        ingest.ingest_topic_files,
    ):
        ingest_job(spark, table_dir, batch_dir)
    for layout in (layouts.DOCUMENT_RECORDS, layouts.TOPIC_DOCUMENTS, layouts.GOLD):
        assert_same_rows(
            *(
                tables[layout].read().drop("timestamp_ms")
                for tables in (stream_output, Output(spark, batch_dir))
            )
        )
    skipped_df = log_df.filter("kind != 'other' AND NOT ingested").select("file_path")
    assert_same_rows(
        stream_output[layouts.UNREADABLE_FILES].read().select("file_path"), skipped_df
    )
    assert not skipped_df.isEmpty()


def test_file_deleted_after_listing_is_ingested_when_restored(
    spark, tmp_path, output, monkeypatch
):
    def run_backfill():
        return collect_rows(
            jobs()["backfill_objects"](spark, str(tmp_path), output, prefix="p").select(
                "object_key"
            )
        )

    for key in ("p/stays", "p/vanishes", "q"):
        write_file(tmp_path / "text_objects", key)
    list_files = files.list_files
    path_to_delete = tmp_path / "text_objects/p/vanishes"
    with monkeypatch.context() as patch:
        patch.setattr(
            files,
            "list_files",
            lambda *args: (list_files(*args), path_to_delete.unlink())[0],
        )
        assert run_backfill() == [("p/stays",)]
    write_file(
        tmp_path / "text_objects",
        "p/vanishes",
        modified_at=moment(0) - datetime.timedelta(days=400),
    )
    assert sorted(run_backfill()) == [("p/stays",), ("p/vanishes",)]


def test_stream_from_jvm_only_filesystem_resumes_after_restart(
    spark, tmp_path, output, stop_once
):
    mount = f"mount{random.getrandbits(32)}"
    write_file(tmp_path / "data/text_objects", "other/x", b"x")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", f"file:{tmp_path}/data"
    )
    old_timestamp = moment(0) - datetime.timedelta(days=400)
    objects = [
        ("p/a b+%41", "mill", moment(9)),
        ("p/b", "cart", moment(8)),
        ("p/late/c", "river", old_timestamp),
    ]

    def write_and_run(new_objects):
        for key, text, modified_at in new_objects:
            write_file(tmp_path / "data/text_objects", key, text.encode(), modified_at)
        return jobs()["backfill_objects"](
            spark, f"viewfs://{mount}/data", output, prefix="p/", max_files=2
        )

    write_and_run(objects[:2])
    stop_once("ingest_events")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        write_and_run(objects[2:])
    table_dir = write_tables(tmp_path / "table", text_objects=objects)
    assert_same_rows(write_and_run([]), jobs()["backfill_objects"](spark, table_dir))
    with pytest.raises(OSError, match="hidden names"):
        write_and_run([("p/_hidden", "wheel", moment(10))])
