"""Compare job results with their reference SQL queries on the sample tables."""

import duckdb
import pytest

from keyloom.cli import jobs
from keyloom.sources.schemas import SCHEMAS
from keyloom.statements import load_sql_statements
from tests.support import assert_same_rows

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def database(sample_data):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_data}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_data, database, name):
    result_df = jobs()[name](spark, sample_data)
    sql_result = database.sql(STATEMENTS[name])
    assert result_df.columns == sql_result.columns
    assert_same_rows(result_df, sql_result.fetchall())
