"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from paths import data_root
from weekpulse.schemas import RAW_TABLES
from weekpulse.session import build_session


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="weekpulse-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()
