"""End-to-end pipeline tests, including edge-case and empty inputs for the stages and jobs."""

import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keyloom.llm import jobs
from keyloom.llm.token_store import read_token_store
from keyloom.llm.tokenizing import tokenizer_file
from tests.llm import test_chat, test_hard_negatives, test_main_text
from tests.llm.corpus import (
    SCHEMA,
    documents,
    make_edge_case_documents,
    check_passthrough_and_collect,
    prose,
)
from tests.losses import MULTI_WAVE_SETTINGS, losing_shuffles
from tests.support import assert_same_rows

BENCHMARK_ITEM = prose("item", 30)


def write_benchmark(data_dir):
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-documents")
    schemas = {
        "documents": SCHEMA,
        "pages": test_main_text.SCHEMA,
        "conversations": test_chat.SCHEMA,
    }
    for name, schema in (schemas | {"embeddings": test_hard_negatives.SCHEMA}).items():
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    write_benchmark(data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]
)
def test_empty_input_produces_empty_output(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean = [(100 + i, prose(100 + i, 60), f"site{i % 3}") for i in range(60)]
    spam = (200, "buy now " * 40, "site0")
    contaminated = (201, f"{prose(0, 50)} {BENCHMARK_ITEM}", "site1")
    duplicates = [
        (202, clean[0][1], "site2"),
        (203, clean[0][1].replace(" ", "\n"), "site2"),
    ]
    rows = [*clean, spam, contaminated, *duplicates, *make_edge_case_documents()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(tmp_path)
    stage_inputs = []

    def spy_on(stage):
        return lambda session, docs_df, data_dir: stage_inputs.append(
            Counter(check_passthrough_and_collect(docs_df))
        ) or stage(session, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    stored_rows = sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    raw, filtered, deduplicated, decontaminated, mixed = stage_inputs

    assert spam in raw - filtered and not any(text is None for _, text, _ in filtered)
    assert filtered - deduplicated == Counter(duplicates + [(20, prose(4, 40), "")] * 2)
    assert deduplicated - decontaminated == Counter(
        [contaminated]
    ) and decontaminated >= Counter(clean)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2

    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.ENCODING_TOKENIZER)))
    expected = Counter()
    for doc_id, text, _ in mixed.elements():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected[doc_id, len(ids), zlib.crc32(ids)] += 1
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows)
        == expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    rows = [(i, prose(i, 60), f"site{i % 3}") for i in range(30)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    write_benchmark(tmp_path)

    def store_and_interrupt(*args):
        jobs.store_and_verify(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "store_and_verify", store_and_interrupt)
        corpus_pipeline.run(spark, str(tmp_path), output)
    for operator in (
        "drop_low_quality",
        "drop_near_duplicates",
        "drop_contaminated",
        "mix_documents",
    ):
        monkeypatch.delattr(corpus_pipeline, operator)
    offsets_df = corpus_pipeline.run(spark, str(tmp_path), output).select(
        "doc_id", "start"
    )
    [completion_marker] = Path(output).glob("token_id_output/*/finished")
    assert offsets_df.count() > 30
    assert_same_rows(
        read_token_store(spark, str(completion_marker.with_name("store"))).drop("ids"),
        offsets_df,
    )


def test_tokens_and_offsets_are_unchanged_after_shuffle_loss(
    spark, sample_data, configure
):
    baseline = corpus_pipeline.run(spark, sample_data).toArrow()
    configure(MULTI_WAVE_SETTINGS)
    with losing_shuffles(spark):
        recovered = corpus_pipeline.run(spark, sample_data).toArrow()
    assert len(baseline) > 0
    assert_same_rows(recovered, baseline)
