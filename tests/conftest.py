import os
from pathlib import Path

import pytest

from keyloom.session import build_session
from keyloom.sources.schemas import SCHEMAS
from keyloom.sources.tables import Table
from tests.brute_force.jobs import ExpectedResults
from tests.odd_tables import EdgeCaseTables, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    # Allow extra stage retries: the recovery tests lose shuffle output far more often than a cluster would.
    "spark.stage.maxConsecutiveAttempts": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[3]",
        {**SETTINGS, "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseTables().all()


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def expected(odd_data):
    """Return a function that computes a job's brute-force result on the edge-case tables."""
    results = ExpectedResults(odd_data)
    return lambda job_name: list(getattr(results, job_name)())


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_once(monkeypatch):
    """Make the next write to a given table fail, leaving its data files without a ``_SUCCESS`` marker."""
    original_save, tables_to_fail = Table._save, set()

    def save_with_injected_failure(table, df, batch):
        original_save(table, df, batch)
        if table.layout.name in tables_to_fail:
            tables_to_fail.remove(table.layout.name)
            Path(table.folder, f"batch={batch}", "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Table, "_save", save_with_injected_failure)
    return tables_to_fail.add
