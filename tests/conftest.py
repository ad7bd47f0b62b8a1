from __future__ import annotations

import os
from pathlib import Path

import pytest

from statcube.operators.graphs import EDGES_PER_TASK_SETTING
from statcube.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_TASK_SETTING
from statcube.session import build_session
from statcube.warehouse import Warehouse
from tests.support import odd_tables
from tests.support.tables import ALL_SCHEMAS, make_arrow_table, write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a data folder of realistic tables containing dirty data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a data folder like `sample_dir`, but large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data folder with a few handwritten rows, nearly all of them edge cases."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data folder of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows using an input table's schema."""

    def create_df(name: str, *rows: dict | tuple):
        return spark.createDataFrame(
            make_arrow_table(name, list(rows)), ALL_SCHEMAS[name]
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths on small inputs: no broadcasts, salted keys, many partitions."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: -1,
            ROWS_PER_TASK_SETTING: 3,
            EDGES_PER_TASK_SETTING: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
