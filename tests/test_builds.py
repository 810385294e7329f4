"""Test batch job outputs, recovery from interruptions and rerun behavior."""

import gzip
import json
from pathlib import Path

import pytest

from keyloom.cli import jobs
from keyloom.operators import metrics
from keyloom.operators.scoring import IntegrityError
from keyloom.plans import (
    counting,
    evaluation,
    extraction,
    ingest,
    manifests,
    registry,
    runs,
    selection,
    serving,
)
from keyloom.sources import layouts
from keyloom.sources.tables import Output
from tests.odd_tables import moment, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def tables(spark, output):
    return Output(spark, output)


def read_json_lines(directory):
    return [
        json.loads(line)
        for path in Path(directory).rglob("*.json.gz")
        for line in gzip.open(path)
    ]


def test_build_resumes_after_interruption_at_each_stage(
    spark, odd_data, expected, tables, stop_once, monkeypatch
):
    def run():
        return extraction.keyphrases_from_objects(spark, odd_data, tables.folder)

    for stage in ("registry", "manifest", "frequencies", "contributions", "keyphrases"):
        stop_once(stage)
        with pytest.raises(InterruptedError):
            run()
    assert {row.state for row in tables[layouts.REGISTRY].read().collect()} == {
        "CREATING"
    }
    with monkeypatch.context() as patch:
        patch.delattr(metrics, "manifest_totals")
        stop_once("registry")
        with pytest.raises(InterruptedError):
            run()

    expected_rows = expected("keyphrases_from_objects")
    assert_same_rows(run(), expected_rows)
    ready = {row[0] for row in expected_rows}
    corpora = {row[0] for row in expected("manifest_from_objects")}
    states = [(corpus, "READY" if corpus in ready else "FAILED") for corpus in corpora]
    assert_same_rows(
        tables[layouts.REGISTRY].read().select("corpus_id", "state"), states
    )
    totals = expected("compute_ngram_metrics")
    assert_same_rows(tables[layouts.FREQUENCIES].read(), totals)
    assert_same_rows(
        tables[layouts.CONTRIBUTIONS].read(),
        [(*row[:3], row[4]) for row in totals if row[4]],
    )
    tag_df = (
        tables[layouts.KEYPHRASES]
        .lookup("web-notes-big")
        .select("tag", "phrase_rank", "keyphrase", "score")
    )
    assert_same_rows(
        tag_df, [row for row in expected_rows if row[0] == "web-notes-big"]
    )


def test_rerun_builds_only_new_and_failed_corpora_unless_config_changes(
    spark, tmp_path, odd_rows, tables
):
    def run(config=None, **texts):
        objects = [(key, text, moment(0)) for key, text in texts.items()]
        data_dir = write_tables(
            tmp_path / str(len(texts)),
            word_model=odd_rows["word_model"],
            text_objects=objects,
        )
        result = extraction.keyphrases_per_document(
            spark, data_dir, tables.folder, config
        )
        failures = [row.corpus_id for row in tables[layouts.FAILURES].read().collect()]
        return dict(collect_rows(result.select("object_key", "keyphrase"))), failures

    assert run(a="mill", b=None) == ({"a": "mill"}, ["b"])
    assert run(a="cart", b="wheel", c="river") == (
        {"a": "mill", "b": "wheel", "c": "river"},
        [],
    )
    assert run('{"top_k": 5}', a="cart", b="the", c="art", d="7") == (
        {"a": "cart", "c": "art", "d": "7"},
        ["b"],
    )


def test_completed_requests_are_not_rebuilt(spark, odd_data, expected, tables):
    registry.register_corpus_requests(spark, odd_data, tables.folder)
    for _ in range(2):
        result = serving.run_corpus_requests(spark, odd_data, tables.folder)
        assert_same_rows(result, expected("run_corpus_requests"))
    assert len(tables[layouts.KEYPHRASES].labels()) == 1
    assert (
        tables[layouts.KEYPHRASES]
        .lookup("shared")
        .select("corpus_id")
        .distinct()
        .count()
        == 2
    )
    states = {row[0]: row[1] for row in expected("register_corpus_requests")}
    rejected_df = tables[layouts.quarantine_layout("corpus_requests")].read()
    assert_same_rows(
        rejected_df.select("corpus_id"),
        [(corpus,) for corpus in states if states[corpus] == "REJECTED"],
    )
    assert (
        rejected_df.filter("contains(body, 'many')").first().reason
        == "TopK does not fit its type"
    )
    stored_df = tables[layouts.CONFIGS].read().select("corpus_id")
    assert_same_rows(
        stored_df, [(corpus,) for corpus in states if states[corpus] != "REJECTED"]
    )


def test_registry_merges_updates_and_deletes(
    spark, tmp_path, odd_rows, odd_data, expected, output
):
    initial_dir = write_tables(
        tmp_path / "early",
        corpus_requests=odd_rows["corpus_requests"][:40],
        corpus_events=[],
    )
    registry.registry_current_state(spark, initial_dir, output)
    assert_same_rows(
        registry.registry_current_state(spark, odd_data, output),
        expected("registry_current_state"),
    )


@pytest.mark.parametrize(
    "order", ["serve replay register serve", "replay register serve replay"]
)
def test_registry_entries_are_not_restored_or_reset_in_any_job_order(
    spark, tmp_path, odd_rows, tables, order
):
    steps = {
        "serve": serving.run_corpus_requests,
        "replay": registry.registry_current_state,
    }
    histories = {
        "plain": [],
        "deleted": ["succeeded", "delete_requested"],
        "contradicted": ["failed"],
    }
    histories["removed"] = [*histories["deleted"], "delete_done"]
    events = [(name, kind) for name, kinds in histories.items() for kind in kinds]
    data_dir = write_tables(
        tmp_path / "data",
        corpus_requests=[
            (id_, moment(0), json.dumps({"CorpusName": id_, "SourcePrefix": "a"}))
            for id_ in histories
        ],
        corpus_events=[(i, *event, moment(i)) for i, event in enumerate(events)],
        text_objects=[("a", "mill", moment(0))],
        source_texts=[],
        word_model=odd_rows["word_model"],
    )
    for step in order.split():
        steps.get(step, registry.register_corpus_requests)(
            spark, data_dir, tables.folder
        )
    states = dict(
        collect_rows(registry.current_registry(tables).select("corpus_id", "state"))
    )
    assert states == {"plain": "READY", "deleted": "DELETED", "contradicted": "READY"}
    assert len(tables[layouts.KEYPHRASES].labels()) == 1


def test_retry_preserves_config_and_is_removed_from_retry_list_on_success(
    spark, tmp_path, odd_rows, tables
):
    bodies = {
        lang: {
            "CorpusName": lang,
            "Tag": "mine",
            "SourceTable": "feed",
            "LanguageCode": lang,
        }
        for lang in ("de", "fr")
    }
    data_dir = write_tables(
        tmp_path / "data",
        corpus_requests=[
            (name, moment(100), json.dumps(body)) for name, body in bodies.items()
        ],
        corpus_events=[
            (i, name, "failed", moment(101)) for i, name in enumerate(bodies)
        ],
        source_texts=[
            (1, "feed", *row, "", 1, moment(0))
            for row in (("straße", 10**12, "de"), ("mill", 10**12, "en"))
        ],
        text_objects=[],
        word_model=odd_rows["word_model"],
    )
    retried_df = serving.rebuild_failed_corpora(spark, data_dir, tables.folder)
    assert_same_rows(
        retried_df,
        [("de-retry", "mine", "READY", ["straße"]), ("fr-retry", "mine", "FAILED", [])],
    )
    assert_same_rows(
        tables[layouts.RETRY_LIST].read(), [("fr", "fr-retry", "", "feed", 2, 2, True)]
    )
    assert_same_rows(
        registry.current_registry(tables).select("corpus_id"),
        [("de-retry",), ("fr-retry",)],
    )


def test_model_change_triggers_rebuild(spark, tmp_path, output):
    for noun, article in (("mill", "wheel"), ("wheel", "mill")):
        model = [(noun, "NOUN", [1.0] * 32), (article, "DET", [1.0] * 32)]
        data_dir = write_tables(
            tmp_path / noun,
            word_model=model,
            text_objects=[("a", "mill. wheel", moment(0))],
        )
        assert collect_rows(
            extraction.keyphrases_per_document(spark, data_dir, output).select(
                "keyphrase"
            )
        ) == [(noun,)]


def test_retry_and_experiment_jobs_write_valid_requests(
    spark, odd_data, expected, output
):
    registry.retry_failed_corpora(spark, odd_data, output)
    bodies = [
        json.loads(line["body"]) for line in read_json_lines(f"{output}/retry_requests")
    ]
    retry_requests = [
        (body["CorpusName"], body["SourcePrefix"], body["SourceTable"])
        for body in bodies
    ]
    assert_same_rows(
        retry_requests,
        [(row[0], row[2], row[3]) for row in expected("retry_failed_corpora")],
    )

    manifests.plan_experiment_corpora(
        spark, odd_data, output, limit=1, names=["dossiers-d4"]
    )
    bodies = sorted(
        line["body"] for line in read_json_lines(f"{output}/planned_requests")
    )
    prefixes = "dossiers/documents/id=d4/", "dossiers/documents/id=d4/0"
    assert list(map(json.loads, bodies)) == [
        {"CorpusName": "dossiers-d4", "SourcePrefix": p} for p in prefixes
    ]


def test_single_part_can_be_rerun_independently(spark, odd_data, expected, tables):
    counting.map_ngram_partials(spark, odd_data, tables.folder)
    rerun_df = counting.map_ngram_partials(
        spark, odd_data, tables.folder, '{"source_prefix": "web-notes/"}', part=2
    )
    expected_rows = expected("map_ngram_partials")
    assert_same_rows(
        rerun_df, [row for row in expected_rows if row[:2] == ("web-notes-big", 2)]
    )
    stored_df = (
        tables[layouts.PARTIAL_FREQUENCIES]
        .read()
        .select("corpus_id", "part", "ngram_len", "ngram", "freq")
    )
    assert_same_rows(stored_df, [row[:5] for row in expected_rows])


def test_merge_is_idempotent_after_interruption(
    spark, tmp_path, odd_rows, odd_data, expected, output, stop_once
):
    older = {
        t: [row for row in odd_rows[t] if row[-1] < moment(90)]
        for t in ("freq_partials", "contrib_partials")
    }
    counting.merge_ngram_partials(
        spark, write_tables(tmp_path / "older", **older), output
    )
    stop_once("merged_totals")
    with pytest.raises(InterruptedError):
        counting.merge_ngram_partials(spark, odd_data, output)
    for _ in range(2):
        assert_same_rows(
            counting.merge_ngram_partials(spark, odd_data, output),
            expected("merge_ngram_partials"),
        )


def test_merges_new_late_redelivered_and_rewritten_files(spark, tmp_path, output):
    def merge(*records):
        rows = [
            ("corpus", name, 1, ngram, freq, moment(day))
            for name, ngram, freq, day in records
        ]
        data_dir = write_tables(
            tmp_path / str(hash(records)), freq_partials=rows, contrib_partials=[]
        )
        return dict(
            collect_rows(
                counting.merge_ngram_partials(spark, data_dir, output).select(
                    "ngram", "ngram_freq"
                )
            )
        )

    initial = ("a", "mill", 1, 0), ("b", "mill", 10, 100)
    new = ("c", "mill", 100, 100)
    late = ("d", "cart", 1000, -9)
    assert merge(*initial) == {"mill": 11}
    assert merge(*initial, new, late) == {"mill": 111, "cart": 1000}
    assert merge(*initial, new, new, ("d", "wheel", 5, 120)) == {
        "mill": 211,
        "wheel": 5,
    }
    assert merge(("e", "mill", 1, 130)) == {"mill": 212, "wheel": 5}


def test_upsert_handles_out_of_order_and_duplicate_runs(
    spark, tmp_path, odd_rows, odd_data, expected, output
):
    rows = sorted(odd_rows["stored_keyphrases"], key=lambda row: -row[-1])
    for i, batch in enumerate((rows[:30], rows[200:], rows[30:200])):
        runs.upsert_latest_keyphrases(
            spark, write_tables(tmp_path / str(i), stored_keyphrases=batch), output
        )
    late_dir = write_tables(
        tmp_path / "late",
        stored_keyphrases=[("web-notes-big", "z.gz", "stale", 9.0, 5)],
    )
    for data_dir in (late_dir, odd_data):
        assert_same_rows(
            runs.upsert_latest_keyphrases(spark, data_dir, output),
            expected("upsert_latest_keyphrases"),
        )


def test_selection_retains_previous_runs(spark, odd_data, expected, tables):
    for config in (None, '{"top_k": 1}'):
        selection.select_keyphrases(spark, odd_data, tables.folder, config)
    first_run = [row for row in expected("select_keyphrases") if row[0] == "large"]
    assert tables[layouts.KEYPHRASE_RUNS].lookup("large").count() == len(first_run) + 1


def test_invalid_corpora_are_reported_and_not_published(spark, odd_data, tables):
    counting.score_phrases(spark, odd_data, tables.folder)
    failures_df = tables[layouts.FAILURES].read().select("corpus_id", "state")
    assert_same_rows(failures_df, [("faulty", "FAILED"), ("uncounted", "FAILED")])
    assert {
        line["corpus_id"] for line in read_json_lines(f"{tables.folder}/score_lines")
    } == {"large", "small", "lone"}
    with pytest.raises(IntegrityError, match="n-gram .*word"):
        counting.check_ngram_integrity(spark, odd_data, strict=True)


def test_evaluation_overwrites_metrics_and_quarantines_invalid_gold_records(
    spark, odd_data, expected, tables
):
    for _ in range(2):
        evaluation.evaluate_exact_match(spark, odd_data, tables.folder)
    metrics_df = tables[layouts.METRICS].read()
    assert_same_rows(
        metrics_df.drop("variant", "settings", "run_epoch"),
        expected("evaluate_exact_match"),
    )
    assert all(row.settings and row.run_epoch for row in metrics_df.collect())
    assert tables[layouts.quarantine_layout("gold_objects")].read().count() == 19


def test_dataset_ingestion_is_idempotent_and_supports_lookups(
    spark, odd_data, expected, tables
):
    for name in ingest.__all__ * 2:
        jobs()[name](spark, odd_data, tables.folder)
    [article] = [
        row for row in expected("ingest_article_datasets") if row[:2] == ("press", 3)
    ]
    assert_same_rows(
        tables[layouts.DOCUMENTS].lookup("press", 3), [("press", "3", article[3])]
    )
    assert_same_rows(
        tables[layouts.GOLD].lookup("press", 3), [("press", "3", article[4])]
    )
    assert_same_rows(
        tables[layouts.GOLD].lookup("topics", "t1"),
        [("topics", "t1", ["new", None, ""])],
    )
    loaders = (
        "ingest_article_datasets",
        "ingest_token_datasets",
        "ingest_detokenized_dataset",
    )
    assert tables[layouts.DOCUMENTS].read().count() == sum(
        len(expected(name)) for name in loaders
    )
    assert tables[layouts.DOCUMENT_RECORDS].read().count() == len(
        expected("ingest_document_files")
    )
    quarantines = [
        layouts.quarantine_layout(f"{kind}_files", "file_path string")
        for kind in ("document", "key", "topic")
    ]
    assert [tables[layout].read().count() for layout in quarantines] == [3, 3, 12]
