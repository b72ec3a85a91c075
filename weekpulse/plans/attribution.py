"""Attribution jobs: Rockerbox and Northbeam exports to weekly conversions and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import dates, ids
from weekpulse.operators.broadcast import broadcast_if_small
from weekpulse.operators.calendar import with_calendar_week, with_calendar_week_bounds
from weekpulse.operators.cleaning import (affiliate_tier_rows, campaign_id_matches, not_placeholder_id,
                                         route_measures)

WEEK_COLUMNS = ["campaign", "week_name", "week_start_date", "week_end_date"]
MEASURES = ["all_conversions", "all_revenue", "new_conversions", "new_revenue"]

# Rockerbox tier values: the tier-1 channel that holds affiliate traffic and
# the tier-2 sub-network whose rows are reported elsewhere.
AFFILIATE_TIER_1 = "Affiliate"
EXCLUDED_TIER_2 = "pepperjam"


def rockerbox_rows(raw: DataFrame) -> DataFrame:
    """Rockerbox rows with audience and range from the file name and the affiliate id from Tier 3.

    ``kept`` says whether the tier filter keeps the row: Tier 1 is exactly
    'Affiliate', Tier 2 is NULL or not 'pepperjam', and Tier 3 is present and
    does not start with an ASCII letter.
    """
    kept = affiliate_tier_rows(channel=AFFILIATE_TIER_1, excluded_network=EXCLUDED_TIER_2)
    name = dates.audience_name("file_name")
    return raw.select(
        "campaign", "file_name",
        kept.alias("kept"),
        name["is_all_audience"].alias("is_all_audience"),
        name["file_start_date"].alias("file_start_date"),
        name["file_end_date"].alias("file_end_date"),
        ids.tier_affiliate_id("tier_3").alias("affiliate_id"),
        F.col("conversions").cast("decimal(18,4)").alias("conversions"),
        F.col("revenue").cast("decimal(18,4)").alias("revenue"))


def rockerbox_placed_rows(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Kept Rockerbox rows whose file covers exactly one calendar week of their campaign."""
    rows = rockerbox_rows(raw).filter("kept")
    placed = with_calendar_week_bounds(rows, settings, "file_start_date", "file_end_date")
    return placed.withColumnsRenamed({"file_start_date": "week_start_date", "file_end_date": "week_end_date"})


def rockerbox_routed_rows(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Placed Rockerbox rows with conversions and revenue routed to the audience's pair of measures."""
    placed = rockerbox_placed_rows(raw, settings)
    routed = route_measures(F.col("is_all_audience"), "conversions", "revenue")
    return placed.select(*WEEK_COLUMNS, "affiliate_id", *[c.alias(n) for n, c in routed.items()])


def rockerbox_weekly_attribution(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """All-customer and new-customer files merged into one row per campaign week and affiliate.

    The partial aggregate merges the per-file results of both audiences in
    the same pass that sums them.
    """
    return (rockerbox_routed_rows(raw, settings)
            .groupBy(*WEEK_COLUMNS, "affiliate_id")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def northbeam_classified_rows(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Northbeam rows with the affiliate resolution outcome of each row.

    ``outcome``, tested in order: 'other_campaign' (campaign id NULL or
    neither a configured number nor the network name), 'campaign_number',
    'bad_platform' (platform NULL, not JSON or without ``medium``),
    'placeholder' (medium is the network name or the unexpanded macro),
    'medium'.  ``affiliate_id`` is set for the last two resolved outcomes.
    """
    conf = broadcast_if_small(settings.select("campaign", "campaign_numbers", "network_platform"))
    rows = raw.join(conf, "campaign", "left")
    cid = F.col("campaign_id")
    is_number = F.coalesce(F.array_contains("campaign_numbers", cid), F.lit(False))
    rows = rows.withColumns({"_matches": campaign_id_matches("campaign_id", "campaign_numbers", "network_platform"),
                             "_medium": ids.json_medium("platform")})
    rows = rows.withColumn("_candidate", ids.resolve_affiliate_id("campaign_id", "_medium", "campaign_numbers"))
    usable = not_placeholder_id("_medium", "network_platform", ids.UNEXPANDED_AFFILIATE_MACRO)
    outcome = (F.when(~F.col("_matches"), F.lit("other_campaign"))
                .when(is_number, F.lit("campaign_number"))
                .when(F.col("_medium").isNull(), F.lit("bad_platform"))
                .when(~usable, F.lit("placeholder"))
                .otherwise(F.lit("medium")))
    resolved = (F.col("_matches") & F.col("_candidate").isNotNull()
                & not_placeholder_id("_candidate", "network_platform", ids.UNEXPANDED_AFFILIATE_MACRO))
    return rows.select(
        "campaign", "file_name", "date", "campaign_id", "platform",
        dates.to_day("date").alias("day"),
        outcome.alias("outcome"),
        F.when(resolved, F.col("_candidate")).alias("affiliate_id"),
        *[F.col(c).cast("decimal(18,4)").alias(c) for c in
          ("transactions", "transactions_1st_time", "attributed_rev", "attributed_rev_1st_time")])


def northbeam_placed_rows(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Resolved Northbeam rows placed in the calendar week of their day."""
    rows = northbeam_classified_rows(raw, settings).filter(F.col("affiliate_id").isNotNull())
    return with_calendar_week(rows, settings, "day")


def northbeam_weekly_attribution(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Daily Northbeam rows summed per campaign week and resolved affiliate."""
    return (northbeam_placed_rows(raw, settings)
            .groupBy(*WEEK_COLUMNS, "affiliate_id")
            .agg(F.sum("transactions").alias("all_conversions"),
                 F.sum("attributed_rev").alias("all_revenue"),
                 F.sum("transactions_1st_time").alias("new_conversions"),
                 F.sum("attributed_rev_1st_time").alias("new_revenue")))


def northbeam_resolution_audit(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Rows and summed transactions per campaign and resolution outcome."""
    return (northbeam_classified_rows(raw, settings)
            .groupBy("campaign", "outcome")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("transactions").alias("transactions")))
