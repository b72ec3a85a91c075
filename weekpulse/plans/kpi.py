"""The weekly KPI report and the analyses built on it.

``campaign_kpi_report`` is the flagship job: spend from both affiliate
networks and attribution from both attribution tools become one row per
campaign, calendar week and affiliate with acquisition cost and order value.

Plan shape: both sides are aggregated to one row per (campaign, week bounds,
affiliate) *before* the join, so the join never fans out; they are grouped by
exactly the join keys, so the sort-merge join reuses the aggregates'
hash partitioning instead of shuffling again.  The traffic-source lookup is
broadcast after a size check.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions import ids
from weekpulse.functions.ratios import kpi_ratios, pct_change, percent, ratio
from weekpulse.operators.broadcast import broadcast_if_small
from weekpulse.operators.calendar import with_calendar_week, with_calendar_week_bounds
from weekpulse.operators.cleaning import route_measures
from weekpulse.operators.stats import with_group_stats
from weekpulse.plans import attribution, spend

JOIN_KEYS = ["campaign", "week_start_date", "week_end_date", "affiliate_id"]

# Type of the report's sums: wide enough for any number of rows.
TOTAL = "decimal(38,4)"
MEASURES = attribution.MEASURES

KPI_COLUMNS = ["campaign", "week_name", "week_start_date", "week_end_date", "affiliate_id",
               "affiliate_name", "traffic_source", "total_spend", *MEASURES,
               "percent_new_customers_acquired", "new_customer_share", "all_aov", "new_aov", "ncac", "cac"]


def kpi_spend_rows(everflow_weekly: DataFrame, squaredance_rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Weekly spend rows of both networks on calendar weeks, Squaredance names cleaned."""
    ef = everflow_weekly.select(*spend.WEEK_COLUMNS, "affiliate_id", "affiliate_name",
                                "affiliate_network_platform", "spend")
    sd = (spend.squaredance_calendar_rows(squaredance_rows, settings)
          .select(*spend.WEEK_COLUMNS, "affiliate_id",
                  ids.strip_name_id("affiliate_name").alias("affiliate_name"),
                  "affiliate_network_platform", "spend"))
    return ef.unionByName(sd)


def spend_by_affiliate_week(spend_rows: DataFrame) -> DataFrame:
    """One spend row per campaign, week bounds and affiliate: summed spend, smallest name."""
    return (spend_rows.groupBy(*JOIN_KEYS)
            .agg(F.sum("spend").cast(TOTAL).alias("total_spend"), F.min("affiliate_name").alias("affiliate_name"),
                 F.min("week_name").alias("week_name")))


def attribution_rows(rockerbox_weekly: DataFrame, northbeam_weekly: DataFrame) -> DataFrame:
    cols = [*spend.WEEK_COLUMNS, "affiliate_id", *MEASURES]
    return rockerbox_weekly.select(*cols).unionByName(northbeam_weekly.select(*cols))


def attribution_by_affiliate_week(rows: DataFrame) -> DataFrame:
    """Attribution summed per campaign, week and affiliate (grouped on the join keys)."""
    return (rows.groupBy(*JOIN_KEYS)
            .agg(F.min("week_name").alias("week_name"), *[F.sum(m).cast(TOTAL).alias(m) for m in MEASURES]))


def combine_kpis(attribution_week: DataFrame, spend_week: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Attribution left-joined with spend and the traffic-source lookup, with the KPI ratios.

    Spend without attribution drops out; a NULL affiliate id never matches.
    """
    joined = attribution_week.join(spend_week.drop("week_name"), JOIN_KEYS, "left")
    lookup = broadcast_if_small(traffic_sources.select("affiliate_id", "traffic_source"))
    joined = joined.join(lookup, "affiliate_id", "left")
    ratios = kpi_ratios("total_spend", "all_conversions", "all_revenue", "new_conversions", "new_revenue")
    return joined.select(*[c for c in KPI_COLUMNS if c not in ratios],
                         *[col.alias(name) for name, col in ratios.items()]).select(*KPI_COLUMNS)


def kpi_spend_detail(inputs: "KpiInputs") -> DataFrame:
    """Row-level spend of both networks on calendar weeks (Everflow payouts, Squaredance weekly rows).

    Summing these rows once per (campaign, week bounds, affiliate) gives the
    same totals and smallest name as summing the weekly results again, with
    one aggregation and one shuffle instead of two.
    """
    t = inputs.tables
    s = t.campaign_settings
    ef = spend.everflow_placed_rows(t.everflow_payouts, s).select(
        *JOIN_KEYS, "week_name", "affiliate_name", F.col("payout").alias("spend"))
    sd = (spend.squaredance_calendar_rows(inputs.squaredance_rows, s)
          .select(*JOIN_KEYS, "week_name", ids.strip_name_id("affiliate_name").alias("affiliate_name"), "spend"))
    return ef.unionByName(sd)


def kpi_attribution_detail(inputs: "KpiInputs") -> DataFrame:
    """Row-level attribution of both tools, each row's measures already routed to the four columns."""
    t = inputs.tables
    s = t.campaign_settings
    rb = attribution.rockerbox_routed_rows(t.rockerbox_rows, s).select(*JOIN_KEYS, "week_name", *MEASURES)
    nb = attribution.northbeam_placed_rows(t.northbeam_rows, s).select(
        *JOIN_KEYS, "week_name", F.col("transactions").alias("all_conversions"),
        F.col("attributed_rev").alias("all_revenue"), F.col("transactions_1st_time").alias("new_conversions"),
        F.col("attributed_rev_1st_time").alias("new_revenue"))
    return rb.unionByName(nb)


SPEND_SOURCES = ["everflow", "squaredance"]


def export_rows(tables) -> dict[str, DataFrame]:
    """All rows of each vendor export, and whether each is ``used``: placed in a week of its campaign's calendar.

    A used row has its week and affiliate, and its spend or attribution measures.
    """
    s = tables.campaign_settings
    ef = spend.everflow_placed_rows(tables.everflow_payouts, s, how="left").select(
        *JOIN_KEYS, "file_name", "week_name", "affiliate_name", F.col("payout").alias("spend"), F.col("week_name").isNotNull().alias("used"))

    files = with_calendar_week_bounds(
        spend.squaredance_file_weeks(tables.squaredance_spend, s).drop("week_name"), s, "week_start_date", "week_end_date")
    sd = tables.squaredance_spend.join(files, ["campaign", "file_name"], "left").select(
        *JOIN_KEYS, "file_name", "week_name", ids.strip_name_id("affiliate_name").alias("affiliate_name"),
        F.col("money").cast("decimal(18,4)").alias("spend"), F.col("week_name").isNotNull().alias("used"))

    rb = with_calendar_week_bounds(attribution.rockerbox_rows(tables.rockerbox_rows), s, "file_start_date", "file_end_date", how="left")
    routed = route_measures(F.col("is_all_audience"), "conversions", "revenue")
    rb = rb.withColumnsRenamed({"file_start_date": "week_start_date", "file_end_date": "week_end_date"}).select(
        *JOIN_KEYS, "file_name", "week_name", *[c.alias(n) for n, c in routed.items()], (F.col("kept") & F.col("week_name").isNotNull()).alias("used"))

    nb = with_calendar_week(attribution.northbeam_classified_rows(tables.northbeam_rows, s), s, "day", how="left").select(
        *JOIN_KEYS, "file_name", "week_name", F.col("transactions").alias("all_conversions"), F.col("attributed_rev").alias("all_revenue"),
        F.col("transactions_1st_time").alias("new_conversions"), F.col("attributed_rev_1st_time").alias("new_revenue"),
        (F.col("affiliate_id").isNotNull() & F.col("week_name").isNotNull()).alias("used"))
    return {"everflow": ef, "squaredance": sd, "rockerbox": rb, "northbeam": nb}


def export_totals(tables, by: tuple[str, ...] = ("campaign",)) -> DataFrame:
    """The vendor exports summed per source, campaign, week and affiliate, with the number of rows behind each sum.

    With ``file_name`` among the columns ``by``, every export file has sums of its own.

    Rows that the report does not use are counted in one row, without week or
    affiliate.  One pass over the exports thus gives both the report and the
    account of its rows.
    """
    parts = []
    for source, rows in export_rows(tables).items():
        keys = [F.when(F.col("used"), F.col(c)).alias(c) for c in (*JOIN_KEYS[1:], "week_name")]
        sums = [F.sum(F.when(F.col("used"), F.col(c))).alias(c) for c in ("spend", *MEASURES) if c in rows.columns]
        names = [F.min(F.when(F.col("used"), F.col(c))).alias(c) for c in ("affiliate_name",) if c in rows.columns]
        parts.append(rows.groupBy(F.lit(source).alias("source"), *by, *keys, "used")
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_if("used").alias("rows_used"), *sums, *names))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def report_from_totals(totals: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """The KPI report from ``export_totals``."""
    used, is_spend = totals.where("used"), F.col("source").isin(SPEND_SOURCES)
    return combine_kpis(attribution_by_affiliate_week(used.where(~is_spend)), spend_by_affiliate_week(used.where(is_spend)),
                        traffic_sources)


class KpiInputs:
    """The weekly results of the four vendor exports, built once and shared by the KPI analyses."""

    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def everflow_weekly(self) -> DataFrame:
        return spend.everflow_weekly_spend(self.tables.everflow_payouts, self.tables.campaign_settings)

    @cached_property
    def squaredance_rows(self) -> DataFrame:
        return spend.squaredance_spend_rows(self.tables.squaredance_spend, self.tables.campaign_settings)

    @cached_property
    def rockerbox_weekly(self) -> DataFrame:
        return attribution.rockerbox_weekly_attribution(self.tables.rockerbox_rows, self.tables.campaign_settings)

    @cached_property
    def northbeam_weekly(self) -> DataFrame:
        return attribution.northbeam_weekly_attribution(self.tables.northbeam_rows, self.tables.campaign_settings)

    def spend_rows(self) -> DataFrame:
        return kpi_spend_rows(self.everflow_weekly, self.squaredance_rows, self.tables.campaign_settings)

    def attribution_rows(self) -> DataFrame:
        return attribution_rows(self.rockerbox_weekly, self.northbeam_weekly)

    def report(self) -> DataFrame:
        return combine_kpis(attribution_by_affiliate_week(kpi_attribution_detail(self)),
                            spend_by_affiliate_week(kpi_spend_detail(self)),
                            self.tables.traffic_sources)


def campaign_kpi_report(tables) -> DataFrame:
    """One KPI row per campaign, calendar week and affiliate present in attribution."""
    return KpiInputs(tables).report()


# ---------------------------------------------------------------- analyses


def _sum_cols(*names):
    return [F.sum(n).alias(n) for n in names]


def traffic_source_kpis(kpi: DataFrame) -> DataFrame:
    """KPIs per campaign week and traffic source, ratios recomputed from the sums."""
    out = (kpi.groupBy("campaign", "week_name", "traffic_source")
           .agg(F.count(F.lit(1)).alias("affiliates"),
                *_sum_cols("total_spend", "all_conversions", "new_conversions", "all_revenue")))
    return out.withColumns({"ncac": ratio("total_spend", "new_conversions"),
                            "cac": ratio("total_spend", "all_conversions")})


def attribution_consistency_check(kpi: DataFrame) -> DataFrame:
    """KPI rows whose new-customer conversions or revenue exceed the all-customer figures."""
    bad = kpi.filter((F.col("new_conversions") > F.col("all_conversions"))
                     | (F.col("new_revenue") > F.col("all_revenue")))
    return bad.select("campaign", "week_name", "affiliate_id", "all_conversions", "new_conversions",
                      (F.col("new_conversions") - F.col("all_conversions")).cast("decimal(38,4)")
                      .alias("conversions_excess"),
                      "all_revenue", "new_revenue",
                      (F.col("new_revenue") - F.col("all_revenue")).cast("decimal(38,4)").alias("revenue_excess"))


def affiliate_revenue_share(kpi: DataFrame) -> DataFrame:
    """Each affiliate's percentage of its campaign week's revenue and spend."""
    by = ["campaign", "week_name"]
    totals = kpi.groupBy(*by).agg(F.sum("all_revenue").alias("_rev"), F.sum("total_spend").alias("_spend"))
    joined = kpi.join(totals, by, "left")
    return joined.select("campaign", "week_name", "affiliate_id",
                         percent("all_revenue", "_rev").alias("revenue_share_pct"),
                         percent("total_spend", "_spend").alias("spend_share_pct"))


def affiliate_lifetime_summary(kpi: DataFrame) -> DataFrame:
    """Totals and ratios per campaign and affiliate over all reported weeks."""
    out = (kpi.groupBy("campaign", "affiliate_id")
           .agg(F.count(F.lit(1)).alias("weeks"), F.min("week_name").alias("first_week"),
                F.max("week_name").alias("last_week"),
                *_sum_cols("total_spend", "all_conversions", "new_conversions", "all_revenue")))
    return out.withColumns({"ncac": ratio("total_spend", "new_conversions"),
                            "cac": ratio("total_spend", "all_conversions")})


def portfolio_weekly_totals(kpi: DataFrame) -> DataFrame:
    """Totals over all campaigns per week start date; ratios from the totals, never averaged."""
    out = (kpi.groupBy("week_start_date")
           .agg(F.countDistinct("campaign").alias("campaigns"),
                *_sum_cols("total_spend", "all_conversions", "new_conversions", "all_revenue")))
    return out.withColumns({"ncac": ratio("total_spend", "new_conversions"),
                            "cac": ratio("total_spend", "all_conversions"),
                            "all_aov": ratio("all_revenue", "all_conversions")})


def campaign_weekly_rollup(kpi: DataFrame) -> DataFrame:
    """Totals over all affiliates per campaign week, ratios from the totals, and the nCAC change.

    The previous row is the campaign's row at week_name - 1 only.
    """
    out = (kpi.groupBy("campaign", "week_name")
           .agg(*_sum_cols("total_spend", "all_conversions", "all_revenue", "new_conversions", "new_revenue")))
    out = out.withColumns({"ncac": ratio("total_spend", "new_conversions"),
                           "cac": ratio("total_spend", "all_conversions"),
                           "all_aov": ratio("all_revenue", "all_conversions")})
    w = Window.partitionBy("campaign").orderBy("week_name")
    prev_week = F.lag("week_name").over(w)
    prev_ncac = F.lag("ncac").over(w)
    return out.withColumn("ncac_change_pct",
                          F.when(prev_week == F.col("week_name") - 1, pct_change("ncac", prev_ncac)))


ZONE_THRESHOLD = 310.0


def ncac_zone(ncac: Column, previous: Column, threshold: float = ZONE_THRESHOLD) -> Column:
    """'top' if the nCAC is below the threshold and falling, 'red' if above it and rising, else 'neutral'."""
    return (F.when((ncac < threshold) & (ncac < previous), F.lit("top"))
             .when((ncac > threshold) & (ncac > previous), F.lit("red"))
             .otherwise(F.lit("neutral")))


def affiliate_trend_report(kpi: DataFrame, threshold: float = ZONE_THRESHOLD, z: float = 2.0) -> DataFrame:
    """Week-over-week changes, nCAC zone, cost and outlier flags per affiliate and week.

    Previous values come from a window over each (campaign, affiliate), whose
    size is bounded by the number of weeks; campaign-week statistics are an
    aggregate joined back, so no task ever holds a whole campaign week.
    """
    w = Window.partitionBy("campaign", "affiliate_id").orderBy("week_name")
    adjacent = F.lag("week_name").over(w) == F.col("week_name") - 1

    def prev(c):
        return F.when(adjacent, F.lag(c).over(w))

    rows = kpi.select("campaign", "week_name", "affiliate_id", "ncac", "all_revenue", "all_conversions",
                      "total_spend", "new_conversions",
                      prev("ncac").alias("_p_ncac"), prev("all_revenue").alias("_p_rev"),
                      prev("all_conversions").alias("_p_conv"))
    rows = rows.withColumns({
        "ncac_change_pct": pct_change("ncac", "_p_ncac"),
        "revenue_change_pct": pct_change("all_revenue", "_p_rev"),
        "conversions_change_pct": pct_change("all_conversions", "_p_conv"),
    })
    rows = rows.withColumn("zone", ncac_zone(F.col("ncac"), F.col("_p_ncac"), threshold))
    growth = ((F.col("zone") == "red") & (F.col("all_revenue") > F.col("_p_rev"))
              & (F.col("all_conversions") > F.col("_p_conv")))
    rows = rows.withColumn("growth_despite_cost", F.coalesce(growth, F.lit(False)))
    stats = (kpi.groupBy("campaign", "week_name")
             .agg(ratio(F.sum("total_spend"), F.sum("new_conversions")).alias("campaign_ncac"),
                  ratio(F.sum("total_spend"), F.sum("all_conversions")).alias("campaign_cac")))
    rows = with_group_stats(rows, ["campaign", "week_name"], "ncac_change_pct", extra=stats)
    dev = F.col("_stddev")
    outlier = (F.abs(F.col("ncac_change_pct") - F.col("_mean")) > F.lit(z) * dev) & (dev != 0)
    return rows.select("campaign", "week_name", "affiliate_id", "ncac", "ncac_change_pct",
                       "revenue_change_pct", "conversions_change_pct", "zone", "growth_despite_cost",
                       F.coalesce(outlier, F.lit(False)).alias("ncac_outlier"),
                       "campaign_ncac", "campaign_cac")


def zone_summary(trend: DataFrame) -> DataFrame:
    """Affiliates per nCAC zone and flag counts per campaign week."""
    return (trend.groupBy("campaign", "week_name")
            .agg(F.count_if(F.col("zone") == "top").alias("top_count"),
                 F.count_if(F.col("zone") == "red").alias("red_count"),
                 F.count_if(F.col("zone") == "neutral").alias("neutral_count"),
                 F.count_if("growth_despite_cost").alias("growth_despite_cost_count"),
                 F.count_if("ncac_outlier").alias("outlier_count")))


def unmapped_affiliates(kpi: DataFrame, traffic_sources: DataFrame) -> DataFrame:
    """Affiliates in the report without a lookup row, ranked by spend (NULL spend last)."""
    from weekpulse.operators.ranking import global_rank

    known = traffic_sources.select("affiliate_id")
    missing = kpi.filter(F.col("affiliate_id").isNotNull()).join(known, "affiliate_id", "left_anti")
    per = (missing.groupBy("affiliate_id")
           .agg(F.countDistinct("campaign").alias("campaigns"), F.count(F.lit(1)).alias("weeks"),
                *_sum_cols("total_spend", "all_revenue")))
    return global_rank(per, [F.col("total_spend").desc_nulls_last(), F.col("affiliate_id").asc()], "spend_rank")


def affiliate_leaderboard(kpi: DataFrame, k: int = 2) -> DataFrame:
    """Per campaign week the k lowest-nCAC and k highest-nCAC affiliates."""
    from weekpulse.operators.ranking import top_bottom

    rows = kpi.filter(F.col("ncac").isNotNull() & F.col("affiliate_id").isNotNull())
    picks = top_bottom(rows, ["campaign", "week_name"], "affiliate_id", "ncac", k, higher_is_better=False)
    return picks.select("campaign", "week_name", "side", "rank", "affiliate_id", "ncac")


def cost_per_hit(kpi: DataFrame, hits_rate: DataFrame) -> DataFrame:
    """KPI rows with the week's hits, spend per hit and conversions per hit."""
    hits = hits_rate.select("campaign", F.col("week").alias("week_name"), "affiliate_id", "total_hits")
    rows = kpi.filter(F.col("affiliate_id").isNotNull()).select(
        "campaign", "week_name", "affiliate_id", "total_spend", "all_conversions")
    joined = rows.join(hits, ["campaign", "week_name", "affiliate_id"], "left")
    return joined.select("campaign", "week_name", "affiliate_id", "total_hits", "total_spend", "all_conversions",
                         ratio("total_spend", "total_hits").alias("spend_per_hit"),
                         ratio("all_conversions", "total_hits").alias("conversions_per_hit"))


def ncac_quantiles_approx(kpi: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of affiliate nCAC per campaign week (rank error ~1/accuracy)."""
    rows = kpi.filter(F.col("ncac").isNotNull())
    q = F.percentile_approx("ncac", [0.5, 0.9], accuracy)
    out = rows.groupBy("campaign", "week_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("campaign", "week_name", "n", F.col("_q")[0].alias("ncac_p50"),
                      F.col("_q")[1].alias("ncac_p90"))


def spend_coverage_inputs(inputs: KpiInputs) -> tuple[DataFrame, DataFrame]:
    """Spend per (campaign, week bounds, affiliate) and the attribution keys, both grouped on the join keys."""
    spend_week = spend_by_affiliate_week(kpi_spend_detail(inputs))
    attributed = attribution_by_affiliate_week(kpi_attribution_detail(inputs)).select(
        *JOIN_KEYS, F.lit(True).alias("_attributed"))
    return spend_week, attributed


def campaign_spend_coverage(inputs: KpiInputs) -> DataFrame:
    """Per campaign week: total spend, the part with attribution for its affiliate, and that share.

    Shows how much of each week's spend the KPI report can explain; the rest
    is what ``unattributed_spend`` lists.  Both sides are grouped on the join
    keys, so the join needs no further shuffle.
    """
    spend_week, attributed = spend_coverage_inputs(inputs)
    rows = spend_week.join(attributed, JOIN_KEYS, "left")
    out = (rows.groupBy("campaign", "week_name")
           .agg(F.sum("total_spend").alias("total_spend"),
                F.sum(F.when(F.col("_attributed"), F.col("total_spend"))).alias("attributed_spend"),
                F.count(F.lit(1)).alias("affiliates"),
                F.count_if(F.col("_attributed")).alias("attributed_affiliates")))
    zero = F.lit(0).cast("decimal(38,4)")
    return out.select("campaign", "week_name", "affiliates", "attributed_affiliates", "total_spend",
                      F.coalesce("attributed_spend", zero).alias("attributed_spend"),
                      (F.coalesce("total_spend", zero) - F.coalesce("attributed_spend", zero))
                      .cast("decimal(38,4)").alias("unattributed_spend"),
                      ratio(F.coalesce("attributed_spend", zero), "total_spend").alias("attributed_share"))


def affiliate_spend_week_over_week(inputs: KpiInputs) -> DataFrame:
    """Spend per campaign, affiliate and calendar week on both networks, and its change from the week before.

    The previous week is week_name - 1 only; a NULL affiliate id is one
    affiliate.  The window holds one affiliate's weeks of one campaign.
    """
    spend_week = spend_by_affiliate_week(kpi_spend_detail(inputs)).select(
        "campaign", "week_name", "affiliate_id", F.col("total_spend").alias("spend"))
    w = Window.partitionBy("campaign", "affiliate_id").orderBy("week_name")
    prev = F.when(F.lag("week_name").over(w) == F.col("week_name") - 1, F.lag("spend").over(w))
    rows = spend_week.withColumn("spend_prev", prev)
    return rows.select("campaign", "week_name", "affiliate_id", "spend", "spend_prev",
                       (F.col("spend") - F.col("spend_prev")).alias("spend_change"),
                       pct_change("spend", "spend_prev").alias("spend_change_pct"))


def ncac_change_drivers(kpi: DataFrame) -> DataFrame:
    """Each affiliate's part in the weekly change of its campaign's cost per new customer (nCAC).

    Spend above what its extra customers would have cost at last week's price
    raises the nCAC; the parts of a campaign week add up to its whole change.
    Weeks without an nCAC, or whose previous week has none, are left out; a
    missing figure counts as 0, and rows without an affiliate id count as one
    affiliate.  Every row counts once for its own week and once, negated, for
    the next, so both weeks meet in one aggregation instead of a self-join.
    """
    weeks = Window.partitionBy("campaign").orderBy("week_name")
    totals = campaign_weekly_rollup(kpi).select(
        "campaign", "week_name", "ncac", "new_conversions",
        F.when(F.lag("week_name").over(weeks) == F.col("week_name") - 1, F.lag("ncac").over(weeks)).alias("previous_ncac"))
    totals = totals.where("ncac IS NOT NULL AND previous_ncac IS NOT NULL").withColumnRenamed("new_conversions", "customers")

    sides = F.explode(F.array(*(F.struct((F.col("week_name") + later).alias("week_name"), F.lit(sign).alias("sign"))
                                for later, sign in ((0, 1), (1, -1)))))
    rows = kpi.select("campaign", "affiliate_id", "total_spend", "new_conversions", sides.alias("side"))
    changes = rows.groupBy("campaign", "side.week_name", "affiliate_id").agg(*(
        F.coalesce(F.sum(F.when(F.col("side.sign") > 0, F.col(c)).otherwise(-F.col(c))), F.lit(0)).cast(TOTAL).alias(name)
        for c, name in (("total_spend", "spend_change"), ("new_conversions", "new_conversions_change"))))
    extra = F.col("spend_change").cast("double") - F.col("previous_ncac") * F.col("new_conversions_change").cast("double")
    return changes.join(totals, ["campaign", "week_name"]).select(
        "campaign", "week_name", "affiliate_id", "spend_change", "new_conversions_change",
        F.round(ratio(extra, "customers"), 9).alias("contribution"),
        F.round(F.col("ncac") - F.col("previous_ncac"), 9).alias("campaign_ncac_change"))
