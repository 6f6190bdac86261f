"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import TABLE_SCHEMAS, write_table, write_tables
from tests.helpers import LARGE_DATA_CONF
from tidytally.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough to test estimates and models."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    """Return the path to a sample dataset large enough for a holdout split."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample dataset (default config) and the edge-case dataset (large-data config)."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def vanishing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output roughly once a second, forcing Spark to recompute the affected stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        # Back off exponentially so that every stage eventually completes, even on a slow machine.
        delay_seconds = 0.7
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
