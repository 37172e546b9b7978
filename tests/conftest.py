import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from freightlens.schemas import INPUT_TABLES
from freightlens.session import SESSION_SETTINGS
from freightlens.sources.files import HadoopDirectory
from freightlens.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, add_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Reduce UI and checksum overhead, which would dominate these small jobs.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of input tables with about 15,000 booking records."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case input tables with nulls, ties, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty input tables."""
    input_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        add_input_file(input_dir, name, [])
    return str(input_dir)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that interrupts a job just before it publishes the given table version."""
    original_add_text = HadoopDirectory.add_text

    @contextmanager
    def interrupt_before_publish(table, version=1):
        def add_text_or_raise(directory, name, text):
            if (
                directory.path.endswith(f"/{table}/_versions")
                and name == f"{version}.json"
            ):
                raise InterruptedError("stopped by the test")
            original_add_text(directory, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(HadoopDirectory, "add_text", add_text_or_raise)
            yield

    return interrupt_before_publish


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    settings(LARGE_DATA_CONF)
