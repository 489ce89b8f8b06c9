"""Shared fixtures: the Spark session, test data directories and fault injection."""

from __future__ import annotations

import logging
import os
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from quayside.session import build_session, session_settings
from quayside.sources.store import IndexStore
from quayside.sources.tables import SCHEMAS
from tests.awkward_tables import build_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # A time zone with daylight saving time exposes any step that treats the tables' UTC timestamps as local time.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
    }
    session = build_session("quayside tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> IndexStore:
    return IndexStore(spark, str(tmp_path / "store"))


@pytest.fixture
def log(caplog) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "quayside")
    return caplog


@pytest.fixture
def crash_on_publish(monkeypatch) -> Callable[[], AbstractContextManager]:
    """Provide a context manager that injects and expects a crash after rows are staged but before they are published."""
    original_publish = IndexStore.publish

    def failing_publish(store, append=(), replace=(), write_id=None) -> None:
        append, replace = list(append), list(replace)
        if any(staged.rows for staged in append + replace):
            raise ConnectionError("crashed before publishing")
        original_publish(store, append, replace, write_id)

    @contextmanager
    def expect_crash() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed before publishing"
        ):
            patch.setattr(IndexStore, "publish", failing_publish)
            yield

    return expect_crash


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs are spread across tasks like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle output three times. Spark allows four attempts per stage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(3):
            if not stop_event.wait(timeout=0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
