"""Shared fixtures for the Spark session, input directories and stores."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable
from pathlib import Path

import pytest

from tallyhub.session import build_session
from tallyhub.sinks.store import Store
from tallyhub.sources.tables import SCHEMAS
from tests.support import write_table


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so test with one that has daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows to a new data directory. Omitted tables are empty."""
    counter = itertools.count()

    def make_data_dir(**rows_by_table: list[dict]) -> str:
        data_dir = tmp_path / f"data{next(counter)}"
        for name in SCHEMAS:
            write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
        return str(data_dir)

    return make_data_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))
