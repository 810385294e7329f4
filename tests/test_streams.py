"""Tests for streaming jobs across multiple micro-batches, mid-batch failures and restarts with new input files."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.cli import jobs
from keyloom.sources import layouts
from keyloom.sources.tables import Output
from tests.odd_tables import moment, write_table, write_tables
from tests.support import assert_same_rows

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "backfill_objects": (["text_objects"], "ingested_objects"),
    "stream_upsert_documents": (["source_texts"], "current_documents"),
    "stream_document_keyphrases": (["text_objects"], "object_keyphrases"),
    "stream_word_frequencies": (["source_texts"], "word_frequencies"),
    "stream_daily_candidates": (["source_texts"], "daily_lists"),
    "stream_feed_ngram_metrics": (["source_texts"], "feed_totals"),
    "stream_top_phrases": (["freq_partials", "contrib_partials"], "top_phrases"),
    "stream_registry_state": (["corpus_events"], "event_log"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_results_are_unaffected_by_batching_failures_and_restarts(
    spark, tmp_path, odd_rows, expected, output, stop_once, name
):
    source_tables, last_table = STREAMS[name]
    data_dir = write_tables(
        tmp_path / "data",
        **{
            table: rows
            for table, rows in odd_rows.items()
            if table not in source_tables
        },
    )

    def write_input_files(*file_indices):
        for table in source_tables:
            shuffled_rows = random.Random(0).sample(
                odd_rows[table], len(odd_rows[table])
            )
            for file_index in file_indices:
                write_table(
                    f"{data_dir}/{table}.parquet/{file_index}.parquet",
                    table,
                    shuffled_rows[file_index::3],
                )

    def run_job():
        return jobs()[name](spark, data_dir, output, max_files=1)

    write_input_files(0)
    run_job()
    write_input_files(1, 2)
    stop_once(last_table)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    assert_same_rows(run_job(), expected(name))

    # Simulate a crash after the final write but before the batch is committed to the checkpoint.
    [checkpoint_dir] = Path(output, "progress").iterdir()
    for commit_file in ("2", ".2.crc"):
        (checkpoint_dir / "commits" / commit_file).unlink()
    assert_same_rows(run_job(), expected(name))


def test_bucketed_totals_apply_each_batch_exactly_once_after_crash(
    spark, tmp_path, odd_rows, expected, output
):
    for table, file_index in itertools.product(
        ("freq_partials", "contrib_partials"), range(2)
    ):
        write_table(
            f"{tmp_path}/{table}.parquet/{file_index}.parquet",
            table,
            odd_rows[table][file_index::2],
        )
    jobs()["stream_ngram_totals"](spark, str(tmp_path), output, max_files=1)
    for write_committed in (True, False):
        markers_to_delete = (
            []
            if write_committed
            else list(Path(output).glob("bucketed_totals/*1-*/_SUCCESS"))
        )
        for path in [
            *markers_to_delete,
            *(
                Path(output, "progress/totals/commits", name)
                for name in ("1", ".1.crc")
            ),
        ]:
            path.unlink()
        assert_same_rows(
            jobs()["stream_ngram_totals"](spark, str(tmp_path), output),
            expected("stream_ngram_totals"),
        )


def test_redelivered_object_is_ingested_and_logged_once(spark, tmp_path, output):
    for file_index, keys in enumerate((["p/a", "q/b"], ["p/a", "p/c", "p/c"])):
        rows = [(key, "text", moment(file_index)) for key in keys]
        write_table(
            f"{tmp_path}/text_objects.parquet/{file_index}.parquet",
            "text_objects",
            rows,
        )
        ingested_df = jobs()["backfill_objects"](
            spark, str(tmp_path), output, prefix="p/"
        )
    for df in (ingested_df, Output(spark, output)[layouts.INGEST_EVENTS].read()):
        assert_same_rows(df.select("object_key"), [("p/a",), ("p/c",)])


def test_late_arriving_first_document_can_retract_phrase(
    spark, tmp_path, odd_rows, output
):
    data_dir = write_tables(tmp_path, word_model=odd_rows["word_model"])
    phrases_by_run = []
    for doc_id, text in ((2, "plus void"), (1, "minus. minus. plus void")):
        row = (doc_id, "feed", text, 1740000000000, "en", "", 1, moment(0))
        write_table(
            f"{data_dir}/source_texts.parquet/{doc_id}.parquet", "source_texts", [row]
        )
        phrases_by_run.append(
            [
                row.ngram
                for row in jobs()["stream_feed_ngram_metrics"](
                    spark, data_dir, output
                ).collect()
            ]
        )
    assert "plus void" in phrases_by_run[0] and sorted(phrases_by_run[1]) == [
        "minus",
        "plus",
        "void",
    ]
