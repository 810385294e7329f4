"""Tests that run jobs on the sample tables and check results against reference SQL and known text content."""

import html
import re
import runpy
import sys

import duckdb
import pyarrow.parquet as pq
import pytest

from keyloom.llm import jobs, statements
from tests.support import assert_same_rows, collect_rows


def read_table_rows(data_dir, table_name, *columns):
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.document_quality, statements.DOCUMENT_QUALITY_SQL),
        (
            jobs.documents_without_boilerplate,
            statements.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
    ],
    ids=["quality", "boilerplate"],
)
def test_job_matches_reference_sql(spark, sample_data, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        result_df = job(spark, sample_data)
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_cli_flags_documents_containing_benchmark_items(
    spark, sample_data, tmp_path, monkeypatch
):
    args = [
        "benchmark_contamination",
        "--data",
        sample_data,
        "--result",
        f"{tmp_path}/found.parquet",
    ]
    monkeypatch.setattr(sys, "argv", ["keyloom.llm", *args])
    runpy.run_module("keyloom.llm", run_name="__main__")

    def normalize_text(text):
        return re.sub(r"\W", "", text.casefold())

    items = [
        normalize_text(text)
        for (text,) in read_table_rows(sample_data, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_table_rows(sample_data, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        read_table_rows(tmp_path, "found", "doc_id", "contaminated"), expected
    )


def test_main_text_matches_article_element(spark, sample_data):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read_table_rows(sample_data, "pages", "page_id", "html")
    ]
    assert_same_rows(
        jobs.page_main_texts(spark, sample_data).select("page_id", "text"), expected
    )
