"""Fixed schemas of the raw exports and of the standard intermediate tables.

Vendor exports are read as text and converted by column name into these
types; money and attributed conversions are ``decimal(18,4)`` so that sums do
not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

CAMPAIGN_SETTINGS = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("campaign_numbers", T.ArrayType(T.StringType())),
    T.StructField("network_platform", T.StringType()),
    T.StructField("attribution_tool", T.StringType()),
    T.StructField("calendar_start", T.DateType()),
    T.StructField("calendar_weeks", T.IntegerType()),
])

TRAFFIC_SOURCES = T.StructType([
    T.StructField("affiliate_id", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
])

EVERFLOW = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("network_affiliate_id", T.StringType()),
    T.StructField("affiliate_name", T.StringType()),
    T.StructField("payout", MONEY),
    T.StructField("sub1", T.StringType()),
])

SQUAREDANCE = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("affiliate_id", T.StringType()),
    T.StructField("affiliate_name", T.StringType()),
    T.StructField("money", MONEY),
])

ROCKERBOX = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("tier_1", T.StringType()),
    T.StructField("tier_2", T.StringType()),
    T.StructField("tier_3", T.StringType()),
    T.StructField("conversions", MONEY),
    T.StructField("revenue", MONEY),
])

NORTHBEAM = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("transactions", MONEY),
    T.StructField("transactions_1st_time", MONEY),
    T.StructField("attributed_rev", MONEY),
    T.StructField("attributed_rev_1st_time", MONEY),
])

AFFILIATE_HITS = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("affiliate_id", T.StringType()),
    T.StructField("hits", T.LongType()),
    T.StructField("conversions", T.LongType()),
])

CHANNEL_WEEKS = T.StructType([
    T.StructField("week", T.IntegerType()),
    T.StructField("channel", T.StringType()),
    T.StructField("wow_revenue_change", T.IntegerType()),
    T.StructField("wow_ncac_change", T.IntegerType()),
    T.StructField("spend", MONEY),
    T.StructField("all_customers", T.LongType()),
    T.StructField("new_customers", T.LongType()),
    T.StructField("aov_for_all_customers", MONEY),
    T.StructField("aov_for_new_customers", MONEY),
    T.StructField("revenue_from_all_customers", MONEY),
    T.StructField("revenue_from_new_customers", MONEY),
    T.StructField("ncac", MONEY),
    T.StructField("cac", MONEY),
])

SHEET_CELLS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

# Raw tables by name, as the weekly jobs receive them.
RAW_TABLES = {
    "campaign_settings": CAMPAIGN_SETTINGS,
    "traffic_sources": TRAFFIC_SOURCES,
    "everflow_payouts": EVERFLOW,
    "squaredance_spend": SQUAREDANCE,
    "rockerbox_rows": ROCKERBOX,
    "northbeam_rows": NORTHBEAM,
    "affiliate_hits": AFFILIATE_HITS,
    "channel_weeks": CHANNEL_WEEKS,
    "sheet_cells": SHEET_CELLS,
}

# Vendor exports and the column each one's rows are keyed to a file by.
VENDOR_EXPORTS = {
    "everflow": "everflow_payouts",
    "squaredance": "squaredance_spend",
    "rockerbox": "rockerbox_rows",
    "northbeam": "northbeam_rows",
}

CALENDAR = T.StructType([
    T.StructField("campaign", T.StringType()),
    T.StructField("week_name", T.IntegerType()),
    T.StructField("week_start_date", T.DateType()),
    T.StructField("week_end_date", T.DateType()),
])
