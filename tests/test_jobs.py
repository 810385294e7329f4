"""Check the output schema of jobs run on empty input tables."""

import inspect
from pathlib import Path

import pytest

from keyloom.cli import jobs

JOBS = {
    name: job
    for name, job in jobs().items()
    if "snapshots" not in inspect.signature(job).parameters
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_data, name):
    result = JOBS[name](spark, empty_data)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[name]
    assert result.collect() == []
