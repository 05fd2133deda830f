"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sizerun.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which contains one directory of tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
