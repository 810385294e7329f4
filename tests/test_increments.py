"""Tests for incrementally merging partial files and refreshing corpora after the store changes."""

import gzip
import json
import os
from pathlib import Path

import pytest

from keyloom.operators import metrics
from keyloom.plans import ledger
from keyloom.plans.counting import merge_ngram_partials
from keyloom.plans.extraction import keyphrases_from_objects
from keyloom.plans.refresh import refresh_changed_corpora
from keyloom.sources import layouts
from keyloom.sources.tables import Output, Table
from tests.odd_tables import moment, write_table, write_tables
from tests.support import assert_same_rows, collect_rows

BUILD_LAYOUTS = [
    layouts.MANIFEST,
    layouts.FREQUENCIES,
    layouts.CONTRIBUTIONS,
    layouts.SCORES,
    layouts.KEYPHRASES,
]


def test_corrected_file_is_retracted_even_if_others_are_archived(
    spark, tmp_path_factory, output, stop_once
):
    def run_merge(freq_rows, contrib_rows=()):
        rows = (
            [("corpus", name, 1, *values, moment(0)) for name, *values in partials]
            for partials in (freq_rows, contrib_rows)
        )
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"),
            **dict(zip(("freq_partials", "contrib_partials"), rows)),
        )
        return {
            row[2]: row[3:5]
            for row in collect_rows(merge_ngram_partials(spark, data_dir, output))
        }

    freq_a = ("a", "mill", 1)
    freq_b = ("b", "mill", 10)
    freq_c = ("c", "mill", 100)
    small_contrib = ("y", "mill", 0.25)
    assert run_merge(
        [freq_a, freq_b, ("b", "typo", 1), freq_c],
        [("x", "mill", 2.0**100), small_contrib],
    )["mill"] == (111, 2.0**100)
    stop_once("merged_totals")
    with pytest.raises(InterruptedError):
        run_merge([("b", "mill", 15), freq_c])
    assert run_merge([("b", "mill", 20), freq_c], [("x", "cart", 0.5)]) == {
        "mill": (121, 0.25),
        "cart": (None, 0.5),
    }
    assert run_merge([freq_b, ("b", "typo", 1)], [("y", "cart", 0.5)])["mill"] == (
        111,
        None,
    )
    assert run_merge([("c", "mill", 200)]) == {
        "mill": (211, None),
        "typo": (1, None),
        "cart": (None, 1.0),
    }


@pytest.mark.parametrize("new_day", [100, -100], ids=["on time", "late"])
@pytest.mark.parametrize("as_lines", [False, True])
def test_incremental_merge_reads_only_new_files_and_affected_buckets(
    spark, tmp_path, output, monkeypatch, as_lines, new_day
):
    def write_partial(name, corpora, day):
        if as_lines:
            lines = "".join(
                json.dumps({"corpus_id": corpus, "ngram": "mill", "freq": 1}) + "\n"
                for corpus in corpora
            )
            (path := tmp_path / f"freq_partials/ngram_len=1/{name}.gz").parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_bytes(gzip.compress(lines.encode()))
        else:
            rows = [(corpus, name, 1, "mill", 1, moment(day)) for corpus in corpora]
            write_table(
                path := tmp_path / f"freq_partials.parquet/{name}.parquet",
                "freq_partials",
                rows,
            )
        os.utime(path, (moment(day).timestamp(),) * 2)
        return path

    old_path = write_partial(
        "old", corpora := [f"corpus{index}" for index in range(30)], 0
    )
    merge_ngram_partials(spark, write_tables(tmp_path, contrib_partials=[]), output)
    # Corrupt the old file but preserve its size and mtime, so a listing can't detect the change.
    old_path.write_bytes(bytes(old_path.stat().st_size))
    os.utime(old_path, (moment(0).timestamp(),) * 2)
    write_partial("new", ["corpus7"], new_day)
    original_save, input_files = Table._save, {}
    monkeypatch.setattr(
        Table,
        "_save",
        lambda *args: input_files.update({args[0].layout: args[1].inputFiles()})
        or original_save(*args),
    )

    merged_df = merge_ngram_partials(spark, str(tmp_path), output).select(
        "corpus_id", "ngram_freq"
    )
    assert_same_rows(
        merged_df, [(corpus, 1 + (corpus == "corpus7")) for corpus in corpora]
    )
    buckets = {
        Path(path).parent.name
        for path in input_files[layouts.MERGED_TOTALS]
        if "/merged_totals/" in path
    }
    assert (
        len(buckets)
        == 1
        < len(list(Path(output).glob("merged_totals/*initial*/buckets=*/bucket=*")))
    )


def test_stored_at_filter_coalesces_many_timestamps_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_TIME_SPANS", 4)
    files_df = spark.range(5000).selectExpr("id", "timestamp_seconds(id) AS stored_at")
    required_df = files_df.filter("id < 50 OR id >= 4950")
    matched_rows = set(
        collect_rows(files_df.filter(ledger._stored_at_filter(required_df)))
    )
    assert set(collect_rows(required_df)) <= matched_rows and len(matched_rows) < 1000
    assert files_df.filter(ledger._stored_at_filter(required_df.limit(0))).isEmpty()


OLD_OBJECTS = {
    "same/a": "old mill",
    "edited/a": "cart",
    "edited/b": "art",
    "shrunk/a": "wheel",
    "shrunk/b": "river",
}
OLD_OBJECTS |= {
    "gone/a": "river",
    "blank/a": "",
    "moved/a": "mill",
    "emptied/a": "mill",
}
NEW_OBJECTS = {
    "same/a": "old mill",
    "edited/a": "wheel",
    "edited/b": "art",
    "edited/c": "art",
    "shrunk/a": "wheel",
}
NEW_OBJECTS |= {
    "gone/a": None,
    "blank/a": "",
    "moved/b": "mill",
    "emptied/a": "",
    "new/a": "cart",
}
EXPECTED_CHANGES = {
    "same": ("kept", 0, 0, 0),
    "edited": ("rebuilt", 1, 0, 1),
    "shrunk": ("rebuilt", 0, 1, 0),
    "gone": ("dropped", 0, 1, 0),
    "blank": ("kept", 0, 0, 0),
    "moved": ("rebuilt", 1, 1, 0),
    "emptied": ("rebuilt", 0, 0, 1),
    "new": ("created", 1, 0, 0),
}


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory, odd_rows):
    """Return (data directory, fresh build tables, keyphrases by corpus) for the old and new store snapshots."""
    snapshots = []
    for texts in (OLD_OBJECTS, NEW_OBJECTS):
        objects = [
            (f"web/documents/id={key}", text, moment(0)) for key, text in texts.items()
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("store"),
            text_objects=objects,
            word_model=odd_rows["word_model"],
        )
        rows = sorted(
            collect_rows(keyphrases_from_objects(spark, data_dir, f"{data_dir}/fresh"))
        )
        keyphrases_by_corpus = {
            name: [row[2] for row in rows if row[0] == f"web-{name}"]
            for name in EXPECTED_CHANGES
        }
        snapshots.append(
            (data_dir, Output(spark, f"{data_dir}/fresh"), keyphrases_by_corpus)
        )
    return snapshots


def assert_equals_fresh_build(actual_tables, fresh_tables):
    for layout in (*BUILD_LAYOUTS, layouts.REGISTRY):
        assert_same_rows(
            *(
                tables[layout].read().drop("run_epoch", "changed_at", "build")
                for tables in (actual_tables, fresh_tables)
            )
        )


def test_refresh_extracts_only_changed_corpora_and_resumes_after_interruptions(
    spark, stores, output, stop_once, monkeypatch
):
    (old_dir, _, old_phrases), (new_dir, fresh_tables, new_phrases), tables = (
        *stores,
        Output(spark, output),
    )
    keyphrases_from_objects(spark, old_dir, output)
    for table_name in (
        "refreshes",
        "registry",
        "manifest",
        "object_digests",
        "scores",
        "keyphrases",
        "registry",
    ):
        stop_once(table_name)
        with pytest.raises(InterruptedError):
            refresh_changed_corpora(spark, new_dir, output)
    monkeypatch.delattr(metrics, "manifest_totals")
    expected_report = [
        (f"web-{name}", *change, old_phrases[name], new_phrases[name])
        for name, change in EXPECTED_CHANGES.items()
    ]
    assert_same_rows(refresh_changed_corpora(spark, new_dir, output), expected_report)
    assert_equals_fresh_build(tables, fresh_tables)
    manifest = tables[layouts.MANIFEST]
    extracted_df = (
        manifest.read_batch(manifest.last_label()).select("corpus_id").distinct()
    )
    assert_same_rows(
        extracted_df,
        [row[:1] for row in expected_report if row[1] in ("created", "rebuilt")],
    )

    output_paths = sorted(Path(output).rglob("*"))
    noop_report = [
        (f"web-{name}", "kept", 0, 0, 0, new_phrases[name], new_phrases[name])
        for name in EXPECTED_CHANGES
        if name != "gone"
    ]
    assert_same_rows(refresh_changed_corpora(spark, new_dir, output), noop_report)
    assert sorted(Path(output).rglob("*")) == output_paths


def test_refresh_from_plain_files_recovers_from_incomplete_refresh(
    spark, stores, tmp_path, output, stop_once
):
    (old_dir, fresh_tables, _), (new_dir, *_) = stores
    refresh_changed_corpora(spark, old_dir, output)
    stop_once("scores")
    with pytest.raises(InterruptedError):
        refresh_changed_corpora(spark, new_dir, output, '{"top_k": 1}')
    for key, text in OLD_OBJECTS.items():
        (path := tmp_path / f"text_objects/web/documents/id={key}").parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_text(text)
    refresh_changed_corpora(spark, [str(tmp_path), old_dir], output)
    assert_equals_fresh_build(Output(spark, output), fresh_tables)
