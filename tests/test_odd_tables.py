"""Every job with reference SQL also agrees with it on the small tables full of
NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from weekpulse import jobs
from weekpulse.schemas import RAW_TABLES

from compare import assert_same_rows
from paths import data_root
from test_report_jobs import CASES as REPORT_CASES
from test_weekly_jobs import CASES as WEEKLY_CASES

CASES = {**WEEKLY_CASES, **REPORT_CASES}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_duck, CASES[name])
