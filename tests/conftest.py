"""Shared pytest fixtures for Spark sessions, test data directories and fault injection."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallywatch.operators.skew import HOT_KEY_ROWS_CONF
from tallywatch.storage.tables import VersionedDirectories
from tests.awkward import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session that forces shuffle joins and skew handling on small tables.

    Its time zone observes daylight saving time.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_ROWS_CONF, "10")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_before_write(monkeypatch):
    """Return a function that injects a one-time failure before a table writes a given batch."""
    original_save = VersionedDirectories.save

    def inject_failure(table_name: str, batch_id: int) -> None:
        def save_or_fail(self, version, df, **options):
            if self.path.endswith(f"/{table_name}") and version == batch_id:
                monkeypatch.setattr(VersionedDirectories, "save", original_save)
                raise InterruptedError("stopped by the test")
            original_save(self, version, df, **options)

        monkeypatch.setattr(VersionedDirectories, "save", save_or_fail)

    return inject_failure
