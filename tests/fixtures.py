"""Small hand-built tables for the weekly jobs (all names and figures made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from weekpulse import schemas

RB_PREFIX = "rbx_conversions_acme_xxxxxxxxxxxxxx"  # 35 characters before the audience


def rb_file(audience: str, week: int) -> str:
    start = dt.date(2024, 7, 1) + dt.timedelta(days=7 * (week - 1))
    return f"{RB_PREFIX}{audience}Customers_{start}_{start + dt.timedelta(days=6)}.csv"


class FixtureTables:
    """Two campaigns over two weeks: 'acme' (Everflow, Squaredance, Rockerbox), 'zenith' (Northbeam)."""

    def __init__(self, spark):
        self.spark = spark
        c = spark.createDataFrame
        self.campaign_settings = c([
            ("acme", [], "everflow", "rockerbox", dt.date(2024, 7, 1), 2),
            ("zenith", ["5"], "everflow", "northbeam", dt.date(2024, 7, 1), 2),
        ], schemas.CAMPAIGN_SETTINGS)
        self.traffic_sources = c([("101", "Search")], schemas.TRAFFIC_SOURCES)
        f = "everflow_acme_2024-07-08.csv"
        self.everflow_payouts = c([
            ("acme", f, "2024-07-01 09:00:00", "101", "Alpha", D("400"), None),
            ("acme", f, "2024-07-07 18:30:00", "101", "Alpha", D("200"), None),
            ("acme", "everflow_acme_2024-07-15.csv", "2024-07-08 10:00:00", "101", "Alpha", D("500"), None),
            ("acme", f, "2024-07-02 12:00:00", "102", "Beta", D("0"), None),
            ("acme", f, "2024-07-03 12:00:00", "900", "test partner", D("50"), None),
            ("acme", "everflow_acme_2024-08-26.csv", "2024-08-20 12:00:00", "101", "Alpha", D("999"), None),
        ], schemas.EVERFLOW)
        self.squaredance_spend = c([
            ("acme", "W1_July1_July7.csv", "101", "Alpha (101)", D("100")),
            ("acme", "W1_July1_July7.csv", "102", "Beta (102)", D("640")),
            ("acme", "W2_July8_July14.csv", "102", "Beta (102)", D("1050")),
        ], schemas.SQUAREDANCE)
        rb = [
            (1, "All", "Affiliate", "net", "101_blog", 4, 400), (1, "All", "Affiliate", "net", "102", 4, 360),
            (1, "All", "Affiliate", None, "103_x", 1, 80), (1, "New", "Affiliate", "net", "101_blog", 2, 220),
            (1, "New", "Affiliate", "net", "102", 2, 150), (2, "All", "Affiliate", "net", "101_blog", 5, 550),
            (2, "All", "Affiliate", "net", "102", 5, 500), (2, "New", "Affiliate", "net", "101_blog", 2, 240),
            (2, "New", "Affiliate", "net", "102", 3, 270),
            (1, "All", "Affiliate", "pepperjam", "101", 9, 900), (1, "All", "Affiliate", "net", "blog_101", 9, 900),
            (1, "All", "Affiliate", "net", None, 9, 900), (1, "All", "Paid Social", "net", "101", 9, 900),
        ]
        self.rockerbox_rows = c([("acme", rb_file(a, w), t1, t2, t3, D(cv), D(rv)) for w, a, t1, t2, t3, cv, rv in rb],
                                schemas.ROCKERBOX)
        nb = "northbeam_zenith_2024-07.csv"
        self.northbeam_rows = c([
            ("zenith", nb, "2024-07-01", "5", "{}", D("1.5"), D("0.5"), D("150"), D("50")),
            ("zenith", nb, "2024-07-02", "everflow", '{"medium":"201"}', D("2"), D("1"), D("180"), D("95")),
            ("zenith", nb, "2024-07-07", "everflow", '{"medium":"201"}', D("1"), D("0"), D("70"), D("0")),
            ("zenith", nb, "2024-07-03", "everflow", '{"medium":"everflow"}', D("9"), D("9"), D("900"), D("900")),
            ("zenith", nb, "2024-07-03", "everflow", '{"medium":"{affiliate_id}"}', D("9"), D("9"), D("900"),
             D("900")),
            ("zenith", nb, "2024-07-05", "99", "{}", D("9"), D("9"), D("900"), D("900")),
            # platform text that is not JSON: skipped, never fatal
            ("zenith", nb, "2024-07-04", "everflow", "medium=201", D("9"), D("9"), D("900"), D("900")),
        ], schemas.NORTHBEAM)

    def table(self, name):
        return getattr(self, name)
