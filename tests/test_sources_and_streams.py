"""Readers, writers, the SQL guard, profiles, streams and the incremental KPI store."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from weekpulse import schemas
from weekpulse.plans import kpi, loaders, spend
from pyspark.sql import types as T
from weekpulse.streaming import kpi_refresh

from compare import spark_rows
from fixtures import FixtureTables


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_channel_sheet_loads_by_name_ignoring_case(spark, tmp_path):
    header = "CHANNEL,week,Spend,nCAC,cac,wow_revenue_change,WoW_nCAC_Change,All_Customers,New_Customers," \
             "AOV_For_All_Customers,AOV_For_New_Customers,Revenue_From_All_Customers,Revenue_From_New_Customers"
    write(str(tmp_path / "cw" / "part1.csv"), header + "\nRadio,4,1050.25,21,18,3,-6,58,50,40,36,2320,1800\n"
                                                       "Kiosk,4,n/a,,33,-7,9,12,8,22,25,264,200\n")
    df = loaders.load_channel_sheet(spark, str(tmp_path / "cw" / "*.csv"), "cw_sheet_test", str(tmp_path / "tbl"))
    assert df.schema == schemas.CHANNEL_WEEKS
    rows = {r.channel: r for r in spark.table("cw_sheet_test").collect()}
    assert rows["Radio"].spend == D("1050.2500") and rows["Radio"].ncac == D("21")
    assert rows["Kiosk"].spend is None and rows["Kiosk"].ncac is None and rows["Kiosk"].week == 4


def test_kpi_store_batches_equal_full_report(spark, tmp_path):
    t = FixtureTables(spark)
    store = kpi_refresh.KpiStore(spark, str(tmp_path / "store"), t.campaign_settings, t.traffic_sources)
    assert store.table().count() == 0
    week1 = {n: t.table(n).filter(~F.col("file_name").contains("07-15") & ~F.col("file_name").contains("W2_")
                                  & ~F.col("file_name").contains("2024-07-08_2024-07-14"))
             for n in kpi_refresh.EXPORT_TABLES}
    rest = {n: t.table(n).join(week1[n].select("campaign", "file_name").distinct(), ["campaign", "file_name"],
                               "left_anti") for n in kpi_refresh.EXPORT_TABLES}
    assert store.apply(1, week1)
    assert not store.apply(1, week1)
    assert store.apply(2, rest)
    # A re-delivered file replaces its rows.
    assert store.apply(3, {"everflow_payouts": t.everflow_payouts.filter(
        F.col("file_name") == "everflow_acme_2024-07-08.csv")})
    got = sorted(spark_rows(store.table()), key=str)
    want = sorted(spark_rows(kpi.campaign_kpi_report(t)), key=str)
    assert got == want
    assert store.applied_batches() == {1, 2, 3}


def test_kpi_store_clears_a_week_left_without_rows(spark, tmp_path):
    t = FixtureTables(spark)
    store = kpi_refresh.KpiStore(spark, str(tmp_path / "store"), t.campaign_settings, t.traffic_sources)
    store.apply(1, {n: t.table(n) for n in kpi_refresh.EXPORT_TABLES})
    nb = t.northbeam_rows
    # The Northbeam file arrives again, now holding only rows that resolve to no affiliate.
    store.apply(2, {"northbeam_rows": nb.filter(F.col("campaign_id") == "99")})
    assert store.table().filter(F.col("campaign") == "zenith").count() == 0
    assert store.table().filter(F.col("campaign") == "acme").count() == 5


def test_kpi_store_reads_a_row_only_when_its_file_arrives(spark, tmp_path, monkeypatch):
    t = FixtureTables(spark)
    folder = str(tmp_path / "store")
    store = kpi_refresh.KpiStore(spark, folder, t.campaign_settings, t.traffic_sources)
    store.apply(1, {n: t.table(n) for n in kpi_refresh.EXPORT_TABLES if n != "northbeam_rows"})
    with monkeypatch.context() as sealed:
        sealed.setattr(store, "_raw", None)
        store.apply(2, {"northbeam_rows": t.northbeam_rows})
    want = sorted(spark_rows(kpi.campaign_kpi_report(t)), key=str)
    assert sorted(spark_rows(store.table()), key=str) == want
    # Under other settings the stored files are placed anew.
    longer = t.campaign_settings.withColumn("calendar_weeks", F.col("calendar_weeks") + 1)
    store = kpi_refresh.KpiStore(spark, folder, longer, t.traffic_sources)
    store.apply(3, {n: t.table(n) for n in ("everflow_payouts", "northbeam_rows")})
    t.campaign_settings = longer
    assert sorted(spark_rows(store.table()), key=str) == sorted(spark_rows(kpi.campaign_kpi_report(t)), key=str)


def test_kpi_store_reruns_a_stopped_batch(spark, tmp_path, monkeypatch):
    t = FixtureTables(spark)
    store = kpi_refresh.KpiStore(spark, str(tmp_path / "store"), t.campaign_settings, t.traffic_sources)
    os.makedirs(tmp_path / "store" / "applied" / "batch=1")  # what a stop during the first record leaves
    assert store.apply(1, {n: t.table(n) for n in kpi_refresh.EXPORT_TABLES})
    fewer = {"northbeam_rows": t.northbeam_rows.filter(F.col("campaign_id") == "99")}

    def stop(touched):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(store, "_refresh", stop)
        with pytest.raises(InterruptedError):
            store.apply(2, fewer)
    assert store.apply(2, fewer)
    assert store.table().filter(F.col("campaign") == "zenith").count() == 0


def test_untyped_files_become_typed_tables(spark, tmp_path):
    folder = str(tmp_path / "unknown")
    write(f"{folder}/one (1)+%20.csv", 'id,Net Spend,day,code,none,big,gaps\n1,12.0000,2024-07-01, 7,,9223372036854775807,\n-2,-3,2024-07-02,8,,1,5\n')
    write(f"{folder}/two.csv", 'day,id,big,note\n,3,9223372036854775808,"a ""b""\n, c"\n')
    write(f"{folder}/empty.csv", "")
    got = {r.column_name: r for r in loaders.load_untyped_csv(spark, {"unknown_files": f"{folder}/*.csv"}, str(tmp_path / "out")).collect()}
    assert {name: (r.data_type, r.value_count, r.total) for name, r in got.items()} == {
        "id": ("bigint", 3, 2.0), "Net Spend": ("double", 2, 9.0), "day": ("string", 2, None), "code": ("string", 2, None),
        "none": ("string", 0, None), "big": ("double", 3, 2.0**64), "note": ("string", 1, None), "gaps": ("bigint", 1, 5.0)}
    assert sorted(r.position for r in got.values()) == list(range(1, 9)) and {r.row_count for r in got.values()} == {3}
    assert {r.note for r in spark.table("unknown_files").collect()} == {None, 'a "b"\n, c'}
