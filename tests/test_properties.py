"""Properties of the weekly KPI report: independent of row order and partitioning,
campaigns independent of each other, and conservation of attributed measures."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekpulse.plans import attribution, kpi
from weekpulse.sources.tables import Tables

from compare import spark_rows
from paths import data_root


class Reshuffled:
    """The tables of a folder, each repartitioned into a different number of randomly filled partitions."""

    def __init__(self, base: Tables, parts: int, campaigns=None):
        self.base, self.parts, self.campaigns = base, parts, campaigns
        self.spark = base.spark

    def table(self, name):
        df = self.base.table(name)
        if self.campaigns is not None and "campaign" in df.columns:
            df = df.filter(F.col("campaign").isin(self.campaigns))
        return df.repartition(self.parts, F.rand(seed=self.parts))

    def __getattr__(self, name):
        if name in ("campaign_settings", "traffic_sources", "everflow_payouts", "squaredance_spend",
                    "rockerbox_rows", "northbeam_rows"):
            return self.table(name)
        raise AttributeError(name)


@pytest.fixture(scope="module")
def base(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def test_report_does_not_depend_on_row_order_or_partitioning(base):
    reference = sorted(spark_rows(kpi.campaign_kpi_report(base)), key=str)
    for parts in (1, 7):
        assert sorted(spark_rows(kpi.campaign_kpi_report(Reshuffled(base, parts))), key=str) == reference


def test_campaigns_are_independent(base):
    campaigns = sorted(r[0] for r in base.campaign_settings.select("campaign").collect())
    some = campaigns[: len(campaigns) // 2]
    full = kpi.campaign_kpi_report(base).filter(F.col("campaign").isin(some))
    alone = kpi.campaign_kpi_report(Reshuffled(base, 3, campaigns=some))
    assert sorted(spark_rows(alone), key=str) == sorted(spark_rows(full), key=str)


def test_report_conserves_attributed_conversions_and_revenue(base):
    report = kpi.campaign_kpi_report(base)
    s = base.campaign_settings
    weekly = (attribution.rockerbox_weekly_attribution(base.rockerbox_rows, s)
              .unionByName(attribution.northbeam_weekly_attribution(base.northbeam_rows, s)))
    totals = [F.sum(m).alias(m) for m in attribution.MEASURES]
    got = report.agg(*totals).first()
    want = weekly.agg(*totals).first()
    for m in attribution.MEASURES:
        assert Decimal(got[m]) == Decimal(want[m])


def test_report_key_is_unique(base):
    report = kpi.campaign_kpi_report(base)
    assert report.groupBy("campaign", "week_name", "affiliate_id").count().filter("count > 1").count() == 0
