"""Channel analytics over the weekly channel table (one row per week and channel).

These are the deterministic forms of the weekly report's analysis: shares,
recomputed metrics, week-over-week and since-start trends, peer outliers,
rankings and the digest picks with their chat message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.functions.ratios import channel_metrics, pct_change, ratio
from weekpulse.operators.cleaning import latest_week
from weekpulse.operators.ranking import rank_in_groups, top_bottom
from weekpulse.operators.stats import peer_outliers, share_of_group

# Digest metrics and whether a higher value is better.
DIGEST_METRICS = {"wow_revenue_change": True, "ncac": False}

# Dashboard metrics and whether a higher value is better.
RANKED_METRICS = {"wow_revenue_change": True, "revenue_from_all_customers": True, "new_customers": True,
                  "ncac": False, "cac": False}


def channel_revenue_share(cw: DataFrame) -> DataFrame:
    """Each channel's percentage of its week's total revenue."""
    rows = cw.select("week", "channel", F.col("revenue_from_all_customers").alias("revenue"))
    return share_of_group(rows, ["week"], "revenue", "share_pct")


def channel_metric_recompute(cw: DataFrame) -> DataFrame:
    """Derived metrics recomputed from the base columns, rounded half to even, and an nCAC check."""
    m = channel_metrics("spend", "all_customers", "new_customers", "aov_for_all_customers",
                        "aov_for_new_customers")
    out = cw.select("week", "channel", F.col("ncac").alias("_exported"),
                    *[c.alias(n) for n, c in m.items()])
    return out.select("week", "channel", "percent_new", "revenue_all", "revenue_new", "ncac", "cac",
                      F.col("ncac").eqNullSafe(F.col("_exported")).alias("ncac_matches"))


def channel_week_over_week(cw: DataFrame) -> DataFrame:
    """Week-over-week change of revenue and nCAC from the weekly values.

    The previous value is the channel's row at week - 1 only; a missing week
    gives NULL rather than reaching further back.  The window holds one
    channel's weeks, which the calendar bounds.
    """
    w = Window.partitionBy("channel").orderBy("week")
    adjacent = F.lag("week").over(w) == F.col("week") - 1
    rows = cw.select("week", "channel",
                     F.col("revenue_from_all_customers").cast("double").alias("revenue"),
                     F.col("ncac").cast("double").alias("ncac"))
    rows = rows.withColumns({"revenue_prev": F.when(adjacent, F.lag("revenue").over(w)),
                             "ncac_prev": F.when(adjacent, F.lag("ncac").over(w))})
    return rows.select("week", "channel", "revenue", "revenue_prev",
                       (F.col("revenue") - F.col("revenue_prev")).alias("revenue_change"),
                       pct_change("revenue", "revenue_prev").alias("revenue_change_pct"),
                       "ncac", "ncac_prev",
                       (F.col("ncac") - F.col("ncac_prev")).alias("ncac_change"),
                       pct_change("ncac", "ncac_prev").alias("ncac_change_pct"))


def channel_trend_since_start(cw: DataFrame) -> DataFrame:
    """Change of revenue and nCAC since the channel's first week with a value."""
    w = Window.partitionBy("channel").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = cw.select("week", "channel",
                     F.col("revenue_from_all_customers").cast("double").alias("revenue"),
                     F.col("ncac").cast("double").alias("ncac"))
    rows = rows.withColumns({"revenue_first": F.first("revenue", ignorenulls=True).over(w),
                             "ncac_first": F.first("ncac", ignorenulls=True).over(w)})
    return rows.select("week", "channel", "revenue_first",
                       (F.col("revenue") - F.col("revenue_first")).alias("revenue_change"),
                       pct_change("revenue", "revenue_first").alias("revenue_change_pct"),
                       "ncac_first",
                       (F.col("ncac") - F.col("ncac_first")).alias("ncac_change"),
                       pct_change("ncac", "ncac_first").alias("ncac_change_pct"))


def channel_biggest_movers(cw: DataFrame, k: int = 3) -> DataFrame:
    """The k largest revenue gains ('up') and losses ('down') of the latest week, rank 1 largest."""
    wow = latest_week(channel_week_over_week(cw)).filter(F.col("revenue_change_pct") != 0)
    up = wow.filter(F.col("revenue_change_pct") > 0).withColumn("direction", F.lit("up"))
    down = wow.filter(F.col("revenue_change_pct") < 0).withColumn("direction", F.lit("down"))
    moves = up.unionByName(down)
    w = Window.partitionBy("direction").orderBy(F.abs("revenue_change_pct").desc(), F.col("channel").asc())
    ranked = moves.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("week", "direction", "rank", "channel", "revenue_change_pct")


def channel_outliers(cw: DataFrame, z: float = 2.0) -> DataFrame:
    """Channels whose revenue change lies more than z sample deviations from the week's peer mean."""
    wow = channel_week_over_week(cw).select("week", "channel", "revenue_change_pct")
    return peer_outliers(wow, ["week"], "revenue_change_pct", z).select(
        "week", "channel", "revenue_change_pct", "peer_mean", "peer_stddev", "z", "is_outlier")


def _metrics_long(cw: DataFrame, metrics: dict[str, bool]) -> DataFrame:
    """One row per week, channel and metric with a non-NULL value, with the metric's direction."""
    long = cw.select("week", "channel", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["week", "channel"], list(metrics), "metric", "value")
    higher = F.col("metric").isin([m for m, up in metrics.items() if up])
    return long.filter(F.col("value").isNotNull()).withColumn("_higher_is_better", higher)


def channel_digest_history(cw: DataFrame, k: int = 2) -> DataFrame:
    """For every week, the k best and k worst channels on revenue change and on nCAC."""
    long = _metrics_long(cw, DIGEST_METRICS)
    picks = top_bottom(long, ["week", "metric"], "channel", "value", k, F.col("_higher_is_better"))
    return picks.select("week", "metric", "side", "rank", "channel", "value")


def channel_digest(cw: DataFrame, k: int = 2) -> DataFrame:
    """The latest week's k best and k worst channels on revenue change and on nCAC."""
    return channel_digest_history(latest_week(cw), k)


def channel_metric_ranks(cw: DataFrame) -> DataFrame:
    """Every channel's rank within each week for each dashboard metric, best first.

    A week holds every channel, so the rank is computed over a range-
    partitioned sort rather than a window that would hold a whole week in
    one task.
    """
    long = _metrics_long(cw, RANKED_METRICS)
    ranked = rank_in_groups(long, ["week", "metric"], "channel", "value", F.col("_higher_is_better"))
    return ranked.select("week", "metric", "channel", "value", "rank")


# How each digest metric is named in the chat message, in message order.
METRIC_LABELS = {"wow_revenue_change": "Revenue week over week", "ncac": "nCAC"}


def digest_messages(picks: DataFrame, cw: DataFrame) -> DataFrame:
    """One plain-text chat message per week naming each pick with two figures.

    A revenue-change pick shows the change and the channel's revenue; an
    nCAC pick shows the nCAC and the new customers.  With at most four picks
    per metric the message stays far below 150 words.  Each week has at most
    eight picks, so the per-week lists are small.
    """
    extra = cw.select("week", "channel", F.col("revenue_from_all_customers").alias("_revenue"),
                      F.col("new_customers").alias("_new"))
    rows = picks.join(extra, ["week", "channel"], "left")
    figure = (F.when(F.col("metric") == "wow_revenue_change",
                     F.format_string("%+.0f%%, revenue %s", F.col("value"),
                                     F.coalesce(F.format_number("_revenue", 0), F.lit("n/a"))))
               .otherwise(F.format_string("%s, %s new customers", F.format_number("value", 2),
                                          F.coalesce(F.col("_new").cast("string"), F.lit("n/a")))))
    item = F.format_string("%s (%s)", F.col("channel"), figure)
    sides = (rows.groupBy("week", "metric", "side")
             .agg(F.array_sort(F.collect_list(F.struct("rank", item.alias("text")))).alias("_items"))
             .withColumn("_text", F.format_string(
                 "%s %s", F.when(F.col("side") == "top", F.lit("best")).otherwise(F.lit("worst")),
                 F.array_join(F.transform("_items", lambda x: x["text"]), " and "))))
    order = F.when(F.col("side") == "top", 0).otherwise(1)
    metrics = (sides.groupBy("week", "metric")
               .agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("_text").alias("t"))))
                    .alias("_sides")))
    label = F.coalesce(*[F.when(F.col("metric") == m, F.lit(text)) for m, text in METRIC_LABELS.items()],
                       F.col("metric"))
    metric_order = F.coalesce(*[F.when(F.col("metric") == m, F.lit(i)) for i, m in enumerate(METRIC_LABELS)],
                              F.lit(len(METRIC_LABELS)))
    metrics = metrics.withColumn("_sentence", F.format_string(
        "%s: %s.", label, F.array_join(F.transform("_sides", lambda x: x["t"]), "; ")))
    weeks = metrics.groupBy("week").agg(
        F.array_sort(F.collect_list(F.struct(metric_order.alias("o"), F.col("_sentence").alias("s"))))
        .alias("_sentences"))
    body = F.array_join(F.transform("_sentences", lambda x: x["s"]), " ")
    return weeks.select("week", F.format_string("Week %d channel digest. %s", F.col("week"), body)
                        .alias("message"))


# What a message may add to a pick, in order of interest: column and wording.
DIGEST_FIGURES = {
    "revenue_from_all_customers": "revenue", "new_customers": "new customers", "spend": "spend",
    "all_customers": "customers", "ncac": "cost per new customer", "cac": "cost per customer",
    "revenue_from_new_customers": "revenue from new customers", "wow_revenue_change": "revenue change",
    "wow_ncac_change": "change in cost per new customer", "aov_for_all_customers": "average order",
    "aov_for_new_customers": "average first order",
}


def weekly_digest_lines(cw: DataFrame) -> DataFrame:
    """One plain-text message per week with a line for each digest pick.

    A line holds the channel, the value it was picked for and the first other
    figure that the channel has that week.  A week without picks still has its
    opening line.
    """
    def figure(column: str):
        return F.concat(F.col(column).cast("decimal(38,2)").cast("string"), F.lit(f" {DIGEST_FIGURES[column]}"))

    def line(column: str):
        others = F.coalesce(*(F.concat(F.lit(", "), figure(c)) for c in DIGEST_FIGURES if c != column), F.lit(""))
        return F.concat(F.regexp_replace("channel", r"[\r\n]", " "), F.lit(": "), figure(column), others)

    picks = channel_digest_history(cw).select("week", "metric", "side", "rank", "channel")
    revenue = F.col("metric") == "wow_revenue_change"
    lines = (picks.join(cw, ["week", "channel"]).groupBy("week").agg(F.array_sort(F.collect_list(F.struct(
        (~revenue).alias("second"), (F.col("side") != "top").alias("worst"), "rank",
        F.when(revenue, line("wow_revenue_change")).otherwise(line("ncac")).alias("text")))).alias("lines")))
    opening = F.concat(F.lit("Best and worst channels of week "), F.col("week").cast("string"))
    return cw.select("week").distinct().join(lines, "week", "left").select(
        "week", F.concat_ws("\n", opening, F.transform("lines", lambda x: x["text"])).alias("message"))


def weekly_report_narrative(cw: DataFrame) -> DataFrame:
    """Analysis, budget advice and a chat summary for every week, as plain text.

    The analysis states the week's totals and their change; the advice moves
    budget away from the channel with the worst nCAC towards the one with the
    best; the summary is the digest message.  All text is templated from
    aggregates, so it is repeatable.
    """
    totals = cw.groupBy("week").agg(F.sum("spend").alias("spend"),
                                    F.sum("revenue_from_all_customers").alias("revenue"),
                                    F.sum("new_customers").alias("new_customers"),
                                    F.count(F.lit(1)).alias("channels"))
    w = Window.orderBy("week")
    totals = totals.withColumn("_prev_rev", F.when(F.lag("week").over(w) == F.col("week") - 1,
                                                   F.lag("revenue").over(w)))
    analysis = F.format_string(
        "Week %d: %d channels spent %s for revenue %s and %s new customers; revenue %s week over week.",
        F.col("week"), F.col("channels"), F.format_number("spend", 2), F.format_number("revenue", 2),
        F.coalesce(F.col("new_customers").cast("string"), F.lit("n/a")),
        F.coalesce(F.format_string("%+.1f%%", pct_change("revenue", "_prev_rev")), F.lit("not comparable")))
    picks = channel_digest_history(cw)
    ncac = picks.filter((F.col("metric") == "ncac") & (F.col("rank") == 1))
    best = ncac.filter(F.col("side") == "top").select("week", F.col("channel").alias("_best"),
                                                      F.col("value").alias("_best_ncac"))
    worst = ncac.filter(F.col("side") == "bottom").select("week", F.col("channel").alias("_worst"),
                                                          F.col("value").alias("_worst_ncac"))
    advice = F.when(F.col("_worst").isNotNull(), F.format_string(
        "Shift budget from %s (nCAC %s) towards %s (nCAC %s).", F.col("_worst"),
        F.format_number("_worst_ncac", 2), F.col("_best"), F.format_number("_best_ncac", 2))
    ).otherwise(F.lit("Too few channels with an nCAC to advise a budget shift."))
    messages = digest_messages(picks, cw)
    out = (totals.join(best, "week", "left").join(worst, "week", "left").join(messages, "week", "left"))
    return out.select("week", analysis.alias("analysis"), advice.alias("budget_advice"),
                      F.coalesce(F.col("message"), F.lit("No channel picks this week.")).alias("summary"))


def channel_spend_response(cw: DataFrame) -> DataFrame:
    """Per channel, what one more new customer costs beside the average cost.

    The slope of the least-squares line of new customers on weekly spend gives
    the customers that more spend brings.  Weeks lacking either figure are left
    out.  The sums are exact (spend in whole ten-thousandths), so a flat line is
    told from a nearly flat one whatever the order of the weeks.
    """
    counted = F.col("spend").isNotNull() & F.col("new_customers").isNotNull()
    x = F.when(counted, (F.col("spend") * 10000).cast("decimal(19,0)"))
    y = F.when(counted, F.col("new_customers").cast("decimal(19,0)"))
    products = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = cw.groupBy("channel").agg(F.count(x).alias("weeks"), *(F.sum(p.cast("decimal(38,0)")).alias(name) for name, p in products.items()))

    def spread(a: str, b: str) -> Column:
        exact = F.col("weeks").cast("decimal(19,0)") * F.col(a + b) - F.col(a) * F.col(b)
        return exact.cast("double")

    lines = sums.select("channel", "weeks", ratio(F.col("x") / 10000, "y").alias("average_ncac"),
                        (ratio(spread("x", "y"), spread("x", "x")) * 10000).alias("slope"),
                        (ratio(spread("x", "y"), spread("x", "x")) * ratio(spread("x", "y"), spread("y", "y"))).alias("r_squared"))
    return lines.withColumn("marginal_ncac", F.when(F.col("slope") > 0, 1 / F.col("slope")))
