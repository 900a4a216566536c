"""Shared fixtures for the Spark session and source datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmart.plans.refresh import load_extracts
from starmart.plans.run import Run
from starmart.session import build_session
from starmart.sources.extracts import BUSINESS_TIME, Extracts
from starmart.warehouse import Warehouse
from tests.made_up import generate_dirty_extracts
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest set of realistic extracts."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to realistic extracts with enough orders for model training."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[tuple]]:
    return generate_dirty_extracts(seed=1)


@pytest.fixture(scope="session")
def messy(tmp_path_factory, messy_tables) -> str:
    """Path to extracts containing dirty data."""
    return write_extracts(tmp_path_factory.mktemp("messy"), messy_tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


def _load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    run = Run(Warehouse(spark))
    load_extracts(run, Extracts(spark, folder).raw, BUSINESS_TIME)
    return run.warehouse


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample) -> Warehouse:
    """A warehouse loaded from the sample; tests must not reload it."""
    return _load_warehouse(spark, sample)


@pytest.fixture(scope="session")
def empty_warehouse(spark, empty) -> Warehouse:
    """A warehouse loaded from empty extracts; tests must not reload it."""
    return _load_warehouse(spark, empty)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """A fresh warehouse with no data loaded."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides the Spark configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
