"""Shared fixtures for the Spark session, warehouse and datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shiftline.session import build_session
from shiftline.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_datasets
from tests.rows import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with task retries, in a time zone whose DST transitions must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
