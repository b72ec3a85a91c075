"""Weekly summaries per campaign: which affiliates and traffic sources moved, as rows and as short texts.

Both take the KPI report, written once, as their input.  The picks are group
limits, so a campaign's affiliates are never gathered in one task; the texts are
made from the picks, of which a campaign has a dozen at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.ratios import pct_change, ratio
from weekpulse.functions.text import markdown_text
from weekpulse.operators.cleaning import latest_week
from weekpulse.operators.ranking import top_bottom
from weekpulse.plans.kpi import ncac_zone

# Metrics of the executive summary in the order of its lines: column, wording, and whether a fall is good.
SUMMARY_METRICS = {"ncac": ("Cost per new customer", True), "all_revenue": ("Revenue", False), "all_conversions": ("Conversions", False)}


def _figure(value: str | Column) -> Column:
    return F.coalesce((F.col(value) if isinstance(value, str) else value).cast("decimal(38,2)").cast("string"), F.lit("unknown"))


def affiliate_movers(kpi: DataFrame, k: int = 2) -> DataFrame:
    """Per campaign and metric, the affiliates that improved and declined most from the week before the latest.

    Affiliates without a value in either week, or without a change, take no part.
    """
    weeks = Window.partitionBy("campaign", "affiliate_id").orderBy("week_name")
    follows = F.lag("week_name").over(weeks) == F.col("week_name") - 1
    metrics = F.array(*(F.struct(F.lit(name).alias("metric"), F.lit(fall_is_good).alias("fall_is_good"), F.col(name).cast("double").alias("value"),
                                 F.when(follows, F.lag(name).over(weeks)).cast("double").alias("previous"))
                        for name, (_, fall_is_good) in SUMMARY_METRICS.items()))
    rows = latest_week(kpi.select("campaign", "week_name", "affiliate_id", metrics.alias("metrics")), "week_name", ["campaign"])
    change = F.round(F.col("m.value") - F.col("m.previous"), 6)
    moved = (rows.select("*", ncac_zone(F.col("metrics")[0]["value"], F.col("metrics")[0]["previous"]).alias("zone"), F.explode("metrics").alias("m"))
             .select("campaign", "week_name", "affiliate_id", "m.metric", "m.value", change.alias("change"), "zone",
                     F.when((change < 0) == F.col("m.fall_is_good"), "improved").otherwise("declined").alias("direction"))
             .where("change <> 0"))
    largest = Window.partitionBy("campaign", "metric", "direction").orderBy(F.abs("change").desc(), "affiliate_id")
    return (moved.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
            .select("campaign", "week_name", "metric", "direction", "rank", "affiliate_id", "value", "change", "zone"))


def executive_summaries(kpi: DataFrame, movers: DataFrame) -> DataFrame:
    """(campaign, summary): a brief Markdown text with the latest week's totals and the affiliates that moved."""
    totals = (latest_week(kpi, "week_name", ["campaign"]).groupBy("campaign", "week_name")
              .agg(*(F.sum(c).alias(c) for c in ("total_spend", "all_revenue", "all_conversions", "new_conversions"))))
    opening = F.concat(F.lit("# "), markdown_text("campaign"), F.lit(", week "), F.col("week_name").cast("string"), F.lit("\n\nSpend **"),
                       _figure("total_spend"), F.lit("**, revenue **"), _figure("all_revenue"), F.lit("**, conversions **"),
                       _figure("all_conversions"), F.lit("**, cost per new customer **"), _figure(ratio("total_spend", "new_conversions")), F.lit("**\n"))
    order = F.array_position(F.array(*map(F.lit, SUMMARY_METRICS)), F.col("metric"))
    label = F.element_at(F.array(*(F.lit(text) for text, _ in SUMMARY_METRICS.values())), order.cast("int"))
    sign = F.when(F.col("change") > 0, "+").otherwise("")
    line = F.concat(F.lit("- "), label, F.lit(" "), F.col("direction"), F.lit(": affiliate "), markdown_text(F.coalesce("affiliate_id", F.lit("unknown"))),
                    F.lit(" at "), _figure("value"), F.lit(" ("), sign, _figure("change"), F.lit(")"))
    lines = movers.groupBy("campaign").agg(F.array_sort(F.collect_list(F.struct(
        order.alias("order"), (F.col("direction") == "declined").alias("worse"), "rank", line.alias("text")))).alias("lines"))
    return totals.join(lines, "campaign", "left").select(
        "campaign", F.concat_ws("\n", opening, F.transform("lines", lambda x: x["text"])).alias("summary"))


def campaign_channel_sheet(kpi: DataFrame) -> DataFrame:
    """The KPI report summed per campaign, week and traffic source, with cost per new customer and revenue change."""
    sheet = (kpi.where(F.col("traffic_source").isNotNull()).groupBy("campaign", "week_name", F.col("traffic_source").alias("channel"))
             .agg(*(F.sum(c).alias(c) for c in ("total_spend", "all_conversions", "all_revenue", "new_conversions", "new_revenue"))))
    weeks = Window.partitionBy("campaign", "channel").orderBy("week_name")
    previous = F.when(F.lag("week_name").over(weeks) == F.col("week_name") - 1, F.lag("all_revenue").over(weeks))
    return sheet.withColumns({"ncac": F.round(ratio("total_spend", "new_conversions"), 6),
                              "revenue_change_pct": F.round(pct_change("all_revenue", previous), 6)})


def campaign_channel_picks(sheet: DataFrame, k: int = 2) -> DataFrame:
    """Per campaign and metric, the best and worst channels of the latest week in its sheet."""
    metrics = F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).alias("value")) for name in ("ncac", "revenue_change_pct")))
    rows = (latest_week(sheet, "week_name", ["campaign"]).select("campaign", "week_name", "channel", F.explode(metrics).alias("m"))
            .select("campaign", "week_name", "channel", "m.*").where("value IS NOT NULL"))
    picks = top_bottom(rows, ["campaign", "week_name", "metric"], "channel", "value", k, F.col("metric") == "revenue_change_pct")
    return picks.select("campaign", "week_name", "metric", "side", "rank", "channel", "value")


def campaign_channel_messages(sheet: DataFrame, picks: DataFrame) -> DataFrame:
    """(campaign, message): a plain chat message that gives each pick a line with two figures."""
    revenue = F.col("metric") == "revenue_change_pct"
    figures = (F.when(revenue, F.concat(_figure("value"), F.lit("% revenue change, revenue "), _figure("all_revenue")))
               .otherwise(F.concat(_figure("value"), F.lit(" per new customer, spend "), _figure("total_spend"))))
    line = F.concat(F.regexp_replace("channel", r"[\r\n]+", " "), F.lit(": "), figures)
    lines = (picks.join(sheet.select("campaign", "week_name", "channel", "all_revenue", "total_spend"), ["campaign", "week_name", "channel"])
             .groupBy("campaign", "week_name").agg(F.array_sort(F.collect_list(F.struct(
                 (~revenue).alias("second"), (F.col("side") != "top").alias("worst"), "rank", line.alias("text")))).alias("lines")))
    opening = F.concat(F.lit("Best and worst traffic sources of "), F.col("campaign"), F.lit(" in week "), F.col("week_name").cast("string"))
    weeks = sheet.groupBy("campaign").agg(F.max("week_name").alias("week_name"))
    return weeks.join(lines, ["campaign", "week_name"], "left").select(
        "campaign", F.concat_ws("\n", opening, F.transform("lines", lambda x: x["text"])).alias("message"))
