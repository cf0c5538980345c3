import os
from pathlib import Path

import pytest

from tempoboard.session import build_session
from tests.crowded import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, settings, write_tables

# Small test jobs don't benefit from low-pause GC, large memory pages or detailed query plans.
_SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tempoboard-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            **_SMALL_JOB_CONF,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Lets the Python workers import the library and the test doubles.
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            # A large UTC offset with daylight saving time exposes any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the folder containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def crowded(tmp_path_factory):
    """Return a folder of random tables with hot keys, ties, duplicates and nulls."""
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder in which every table except the catalog is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as tables to a new folder and returns it."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
