"""Shared fixtures for the Spark session and test tables."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from casemill.scratch import clear_scratch
from casemill.session import build_session
from tests.measuring import physical_plan
from tests.tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared Spark session, with a time zone far from UTC to expose time-zone-dependent results."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Above this limit Spark evicts skipped stages first, including those of jobs that a test is measuring.
        "spark.ui.retainedStages": "1000000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    changed_keys = []

    def set_conf(key, value):
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins, so that joins are planned as they would be for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture(scope="session")
def small_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
