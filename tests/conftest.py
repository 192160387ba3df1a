"""Fixtures shared by all tests. `TEST_DATA_DIR` names the folder that holds the sample tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from claimsieve.features.encoding import STANDARD_LEVELS
from claimsieve.features.provider import provider_features
from claimsieve.features.table import FeatureTable
from claimsieve.models.training_data import HoldOut
from claimsieve.session import build_session
from claimsieve.sources.tables import ClaimTables, read_tables
from tests import samples


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    samples.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, odd_dir: str) -> ClaimTables:
    return read_tables(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_features(odd_tables: ClaimTables) -> FeatureTable:
    return provider_features(odd_tables, STANDARD_LEVELS).checkpoint()


@pytest.fixture(scope="session")
def features(spark: SparkSession, small_dir: str) -> FeatureTable:
    return provider_features(
        read_tables(spark, small_dir), STANDARD_LEVELS
    ).checkpoint()


@pytest.fixture(scope="session")
def split(features: FeatureTable) -> HoldOut:
    return HoldOut.of(features)
