"""Traffic hits per affiliate and the conversion rate they give."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.ratios import ratio
from weekpulse.functions.text import markdown_text
from weekpulse.operators.cleaning import latest_week
from weekpulse.operators.ranking import top_bottom
from weekpulse.operators.reuse import materialize


def affiliate_conversion_rate(hits: DataFrame) -> DataFrame:
    """Summed hits and conversions per campaign, week and affiliate, and conversions / hits.

    Repeated rows count each time; the rate is NULL on zero or NULL hits.
    """
    out = (hits.groupBy("campaign", "week", "affiliate_id")
           .agg(F.sum("hits").cast("bigint").alias("total_hits"),
                F.sum("conversions").cast("bigint").alias("total_conversions")))
    return out.withColumn("conversion_rate", ratio("total_conversions", "total_hits"))


def campaign_traffic_report(rates: DataFrame) -> DataFrame:
    """Each campaign's hits and conversions in its latest week, with a short Markdown report.

    ``rates`` comes from ``affiliate_conversion_rate``.  The report names the
    affiliates with the most conversions above and below what their hits would
    bring at the campaign's own rate.  NULL figures are left out of the text.
    """
    latest = materialize(latest_week(rates, "week", ["campaign"]))
    totals = latest.groupBy("campaign", "week").agg(F.sum("total_hits").alias("total_hits"), F.sum("total_conversions").alias("total_conversions"))
    totals = totals.withColumn("conversion_rate", ratio("total_conversions", "total_hits"))

    surplus = F.round(F.col("total_conversions") - F.col("campaign_rate") * F.col("total_hits"), 6)
    scored = (latest.join(totals.select("campaign", F.col("conversion_rate").alias("campaign_rate")), "campaign")
              .withColumn("surplus", surplus).where("surplus IS NOT NULL"))
    named = F.struct("affiliate_id", "total_hits", "total_conversions")
    picks = top_bottom(scored, ["campaign"], "affiliate_id", "surplus", 1).groupBy("campaign").agg(
        *(F.max(F.when(F.col("side") == side, named)).alias(name) for side, name in (("top", "best"), ("bottom", "worst"))))

    def figure(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label} **"), value.cast("string"), F.lit("**"))

    def affiliate(label: str, pick: str) -> Column:
        return F.concat(F.lit(f"- {label}: affiliate "), markdown_text(F.col(pick)["affiliate_id"]), F.lit(", hits "),
                        F.col(pick)["total_hits"].cast("string"), F.lit(", conversions "), F.col(pick)["total_conversions"].cast("string"))

    rate = F.concat((F.col("conversion_rate") * 100).cast("decimal(38,2)").cast("string"), F.lit("%"))
    heading = F.concat(F.lit("# "), markdown_text("campaign"), F.lit(", week "), F.col("week").cast("string"), F.lit("\n"))
    figures = F.concat_ws(", ", figure("Hits", F.col("total_hits")), figure("conversions", F.col("total_conversions")),
                          figure("conversion rate", rate))
    affiliates = F.concat_ws("\n", affiliate("Most above the campaign's rate", "best"), affiliate("Most below the others", "worst"))
    parts = F.filter(F.array(heading, figures, F.concat(F.lit("\n"), affiliates)), lambda part: F.trim(F.translate(part, "\n", "")) != "")
    return totals.join(picks, "campaign", "left").select(
        "campaign", "week", "total_hits", "total_conversions", "conversion_rate", F.col("best.affiliate_id").alias("best_affiliate_id"),
        F.col("worst.affiliate_id").alias("worst_affiliate_id"), F.concat_ws("\n", parts).alias("report"))
