"""Campaign summaries and restated KPI rows, on hand-computed campaigns and against reference SQL."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from weekpulse import jobs, schemas
from weekpulse.functions.text import markdown_text
from weekpulse.plans import audits, kpi, summaries_sql

from compare import assert_same_rows
from fixtures import FixtureTables


@pytest.mark.parametrize("name", ["affiliate_executive_summary", "campaign_channel_digest", "kpi_restatement_report"])
def test_job_matches_reference_sql(spark, duck, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, getattr(summaries_sql, f"{name.upper()}_SQL"))


def test_markdown_shows_names_as_they_are(spark):
    row = spark.createDataFrame([("*Top* [deal]_1\nx",)], "name string").select(markdown_text("name").alias("t")).first()
    assert row.t == r"\*Top\* \[deal\]\_1 x"


def test_late_payouts_restate_their_week(spark):
    tables = FixtureTables(spark)
    late = [("acme", "everflow_acme_2024-07-22.csv", "2024-07-02", "101", "Alpha", D("100"), None),
            ("acme", "everflow_acme_2024-08-26.csv", "2024-07-09", "101", "Alpha", D("300"), None),
            ("acme", "everflow_acme_2024-08-26.csv", "2024-07-02", "103", "Gamma", D("0"), None)]
    tables.everflow_payouts = tables.everflow_payouts.union(spark.createDataFrame(late, schemas.EVERFLOW))
    got = {(r.week_name, r.affiliate_id): tuple(r)[3:] for r in audits.kpi_restatement_report(kpi.KpiInputs(tables)).collect()}
    assert got == {(1, "101"): (D(700), D(800), 350.0, 400.0, False), (2, "101"): (D(500), D(800), 250.0, 400.0, True),
                   (1, "103"): (None, D(0), None, None, False)}
