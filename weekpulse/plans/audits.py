"""Data-quality audits of the vendor exports and of what the weekly jobs keep.

These answer the questions a data team asks before trusting a weekly
report: which rows were dropped and why, which files are repeated, late or
missing, where the networks disagree, and what spend never reached the KPIs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekpulse.functions import dates, ids
from weekpulse.functions.ratios import ratio
from weekpulse.operators.calendar import week_calendar
from weekpulse.operators.reuse import materialize
from weekpulse.plans import attribution, kpi, spend


def export_row_accounting(tables) -> DataFrame:
    """Per source and campaign: rows read, rows reaching the weekly result, rows dropped.

    Each source is scanned once; a row's fate is a flag computed with a left
    join to the (broadcast) campaign settings, then counted in the same
    aggregate as the rows read.
    """
    counts = [rows.groupBy("campaign").agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
                                           F.count_if("used").alias("rows_used"))
              for source, rows in kpi.export_rows(tables).items()]
    return count_rows(reduce(DataFrame.unionByName, counts))


def count_rows(counts: DataFrame) -> DataFrame:
    """Rows read, used and dropped per source and campaign, from partial counts ``rows`` and ``rows_used``."""
    return (counts.groupBy("source", "campaign").agg(F.sum("rows").alias("rows_read"), F.sum("rows_used").alias("rows_used"))
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_used")))


def quarantined_rows(tables) -> DataFrame:
    """Export rows that cannot be read, each with its source and reason, as text columns.

    'bad_date': Everflow rows whose date is not an ISO date or date-time;
    'bad_file_name': Squaredance rows whose file name does not parse;
    'bad_platform': Northbeam rows that pass the campaign filter but whose
    platform field is not JSON with a ``medium`` (and whose campaign id is
    not a campaign number).  ``row`` holds the original row as JSON.
    """
    s = tables.campaign_settings
    ef = tables.everflow_payouts
    bad_ef = ef.filter(dates.to_day("date").isNull()).select(
        F.lit("everflow").alias("source"), "campaign", "file_name", F.lit("bad_date").alias("reason"),
        F.to_json(F.struct(*ef.columns)).alias("row"))
    sd = tables.squaredance_spend
    parsed = spend.squaredance_file_weeks(sd, s).select("campaign", "file_name")
    bad_sd = sd.join(parsed, ["campaign", "file_name"], "left_anti").select(
        F.lit("squaredance").alias("source"), "campaign", "file_name", F.lit("bad_file_name").alias("reason"),
        F.to_json(F.struct(*sd.columns)).alias("row"))
    nb = tables.northbeam_rows
    classified = attribution.northbeam_classified_rows(nb, s)
    bad_nb = classified.filter(F.col("outcome") == "bad_platform").select(
        F.lit("northbeam").alias("source"), "campaign", "file_name", F.lit("bad_platform").alias("reason"),
        F.to_json(F.struct(*nb.columns)).alias("row"))
    return bad_ef.unionByName(bad_sd).unionByName(bad_nb)


def bad_row_quarantine(tables) -> DataFrame:
    """Quarantined rows counted per source, campaign, file and reason."""
    return (quarantined_rows(tables).groupBy("source", "campaign", "file_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def exact_repeats(df: DataFrame) -> DataFrame:
    """(campaign, file_name, _n) for each row value of ``df`` that occurs ``_n`` > 1 times (NULLs equal).

    Rows are compared by the SHA-256 of their JSON form, so one scan is enough
    and long text is never shuffled; a hot repeated row is counted before the
    shuffle.
    """
    row = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    return (df.groupBy("campaign", "file_name", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1).select("campaign", "file_name", "_n"))


def duplicate_export_rows(tables) -> DataFrame:
    """Per source, campaign and file: row values that occur more than once, and the extra copies."""
    out = []
    for source, name in (("everflow", "everflow_payouts"), ("squaredance", "squaredance_spend"),
                         ("rockerbox", "rockerbox_rows"), ("northbeam", "northbeam_rows")):
        copies = exact_repeats(tables.table(name))
        out.append(copies.groupBy("campaign", "file_name")
                   .agg(F.count(F.lit(1)).alias("repeated_rows"), F.sum(F.col("_n") - 1).alias("extra_copies"))
                   .select(F.lit(source).alias("source"), "campaign", "file_name", "repeated_rows",
                           "extra_copies"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def arrived_late() -> Column:
    """Whether the date at the end of a placed row's file name is more than one day after its week's last day."""
    return F.coalesce(F.datediff(dates.export_date("file_name"), F.col("week_end_date")) > 1, F.lit(False))


def late_payout_report(payouts: DataFrame, settings: DataFrame) -> DataFrame:
    """Everflow rows and spend per campaign week, and the part that arrived in a late export file.

    A row is late when the ISO date at the end of its file name is more than
    one day after its week's last day.
    """
    rows = spend.everflow_placed_rows(payouts, settings).withColumn("_late", arrived_late())
    zero = F.lit(0).cast("decimal(28,4)")
    out = (rows.groupBy("campaign", "week_name")
           .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if("_late").alias("late_rows"),
                F.coalesce(F.sum("payout"), zero).alias("total_spend"),
                F.coalesce(F.sum(F.when(F.col("_late"), F.col("payout"))), zero).alias("late_spend")))
    return out.withColumn("late_share", F.try_divide(F.col("late_spend").cast("double"),
                                                     F.col("total_spend").cast("double")))


def kpi_restatement_report(inputs: kpi.KpiInputs, threshold: float = kpi.ZONE_THRESHOLD) -> DataFrame:
    """KPI rows whose spend changed because Everflow payouts arrived after their week was reported.

    One pass sums the spend with and without the late payouts; only affiliates
    whose sums differ are joined with their attribution.
    """
    s = inputs.tables.campaign_settings
    ef = spend.everflow_placed_rows(inputs.tables.everflow_payouts, s).select(
        *kpi.JOIN_KEYS, F.col("payout").alias("spend"), arrived_late().alias("late"))
    sd = spend.squaredance_calendar_rows(inputs.squaredance_rows, s).select(*kpi.JOIN_KEYS, "spend", F.lit(False).alias("late"))
    changed = (ef.unionByName(sd).groupBy(*kpi.JOIN_KEYS)
               .agg(F.sum(F.when(~F.col("late"), F.col("spend"))).cast(kpi.TOTAL).alias("first_spend"),
                    F.sum("spend").cast(kpi.TOTAL).alias("current_spend"))
               .where(~F.col("first_spend").eqNullSafe(F.col("current_spend"))))
    attributed = kpi.attribution_by_affiliate_week(kpi.kpi_attribution_detail(inputs))
    first, current = ratio("first_spend", "new_conversions"), ratio("current_spend", "new_conversions")
    crossed = ((first < threshold) & (current > threshold)) | ((first > threshold) & (current < threshold))
    return attributed.join(changed, kpi.JOIN_KEYS).select(
        "campaign", "week_name", "affiliate_id", "first_spend", "current_spend", first.alias("first_ncac"), current.alias("current_ncac"),
        F.coalesce(crossed, F.lit(False)).alias("crossed_threshold"))


def affiliate_name_conflicts(payouts: DataFrame, squaredance: DataFrame) -> DataFrame:
    """Affiliate ids seen under two or more distinct names across both networks.

    ``collect_set`` de-duplicates names map-side, so the hot affiliates ship
    only their few distinct names.
    """
    ef = payouts.select(F.col("network_affiliate_id").alias("affiliate_id"), "affiliate_name")
    sd = squaredance.select("affiliate_id", ids.strip_name_id("affiliate_name").alias("affiliate_name"))
    names = ef.unionByName(sd).filter(F.col("affiliate_id").isNotNull() & F.col("affiliate_name").isNotNull())
    out = names.groupBy("affiliate_id").agg(F.array_sort(F.collect_set("affiliate_name")).alias("names"))
    out = out.withColumn("name_count", F.size("names").cast("bigint")).filter(F.col("name_count") >= 2)
    return out.select("affiliate_id", "name_count", "names")


def missing_export_weeks(tables, inputs: kpi.KpiInputs) -> DataFrame:
    """Calendar weeks of each campaign with no spend rows or no attribution rows."""
    s = tables.campaign_settings
    cal = week_calendar(s)
    ef = spend.everflow_placed_rows(tables.everflow_payouts, s).groupBy("campaign", "week_name").agg(
        F.count(F.lit(1)).alias("_n"))
    sd = spend.squaredance_calendar_rows(inputs.squaredance_rows, s).groupBy("campaign", "week_name").agg(
        F.count(F.lit(1)).alias("_n"))
    rb = attribution.rockerbox_placed_rows(tables.rockerbox_rows, s).groupBy("campaign", "week_name").agg(
        F.count(F.lit(1)).alias("_n"))
    nb = attribution.northbeam_placed_rows(tables.northbeam_rows, s).groupBy("campaign", "week_name").agg(
        F.count(F.lit(1)).alias("_n"))
    spend_n = ef.unionByName(sd).groupBy("campaign", "week_name").agg(F.sum("_n").alias("spend_rows"))
    attr_n = rb.unionByName(nb).groupBy("campaign", "week_name").agg(F.sum("_n").alias("attribution_rows"))
    out = (cal.join(spend_n, ["campaign", "week_name"], "left").join(attr_n, ["campaign", "week_name"], "left")
           .select("campaign", "week_name", "week_start_date",
                   F.coalesce("spend_rows", F.lit(0)).cast("bigint").alias("spend_rows"),
                   F.coalesce("attribution_rows", F.lit(0)).cast("bigint").alias("attribution_rows")))
    return out.filter((F.col("spend_rows") == 0) | (F.col("attribution_rows") == 0))


def cross_network_affiliates(inputs: kpi.KpiInputs) -> DataFrame:
    """Affiliates with spend on both networks in the same campaign week, with each network's spend."""
    rows = inputs.spend_rows().filter(F.col("affiliate_id").isNotNull())
    per = (rows.groupBy("campaign", "week_name", "affiliate_id")
           .agg(F.sum(F.when(F.col("affiliate_network_platform") == "Everflow", F.col("spend")))
                .alias("everflow_spend"),
                F.sum(F.when(F.col("affiliate_network_platform") == "Squaredance", F.col("spend")))
                .alias("squaredance_spend"),
                F.count_if(F.col("affiliate_network_platform") == "Everflow").alias("_ef"),
                F.count_if(F.col("affiliate_network_platform") == "Squaredance").alias("_sd")))
    return (per.filter((F.col("_ef") > 0) & (F.col("_sd") > 0))
            .select("campaign", "week_name", "affiliate_id",
                    F.col("everflow_spend").cast("decimal(38,4)").alias("everflow_spend"),
                    F.col("squaredance_spend").cast("decimal(38,4)").alias("squaredance_spend")))


def unattributed_spend(inputs: kpi.KpiInputs) -> DataFrame:
    """Spend the KPI report drops because the affiliate has no attribution that campaign week."""
    attributed = inputs.attribution_rows().select(*kpi.JOIN_KEYS)
    rows = inputs.spend_rows().join(attributed, kpi.JOIN_KEYS, "left_anti")
    return (rows.groupBy("campaign", "week_name", "affiliate_id")
            .agg(F.sum("spend").cast("decimal(38,4)").alias("spend"), F.count(F.lit(1)).alias("spend_rows")))


def spend_by_network_weekly(inputs: kpi.KpiInputs) -> DataFrame:
    """Spend, distinct affiliates and result rows per campaign week and network."""
    rows = inputs.spend_rows()
    return (rows.groupBy("campaign", "week_name", F.col("affiliate_network_platform").alias("network"))
            .agg(F.sum("spend").cast("decimal(38,4)").alias("spend"),
                 F.countDistinct("affiliate_id").alias("affiliates"),
                 F.count(F.lit(1)).alias("rows")))


def active_affiliates_approx(payouts: DataFrame, settings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct Everflow affiliates per campaign week (HyperLogLog++, ~1% error).

    The sketch is a fixed-size partial aggregate, so the cost does not grow
    with the number of distinct affiliates.
    """
    rows = spend.everflow_placed_rows(payouts, settings)
    return (rows.groupBy("campaign", "week_name")
            .agg(F.approx_count_distinct("affiliate_id", rsd).cast("double").alias("active_affiliates")))


def payout_dispute_list(inputs: kpi.KpiInputs) -> DataFrame:
    """Affiliates whose network claims more conversions than attribution confirms, with the spend at stake.

    Claims come from the traffic hits.  Campaign weeks without any attribution
    row are left out: their export is missing, which says nothing about the
    conversions.  Rows without an affiliate id take no part.
    """
    figures = {"claimed": "bigint", "attributed": kpi.TOTAL, "spend": kpi.TOTAL}
    sources = [inputs.tables.affiliate_hits.withColumnsRenamed({"week": "week_name", "conversions": "claimed"}),
               kpi.kpi_attribution_detail(inputs).withColumnRenamed("all_conversions", "attributed").withColumn("has_attribution", F.lit(True)),
               kpi.kpi_spend_detail(inputs)]
    keys = ["campaign", "week_name", "affiliate_id"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  (s.select(*keys, *(c for c in (*figures, "has_attribution") if c in s.columns)) for s in sources))
    sums = materialize(rows.where("affiliate_id IS NOT NULL").groupBy(*keys).agg(
        *(F.sum(c).cast(kind).alias(c) for c, kind in figures.items()), F.max("has_attribution").alias("has_attribution")))

    attributed, claimed = F.coalesce("attributed", F.lit(0).cast(kpi.TOTAL)), F.col("claimed").cast(kpi.TOTAL)
    disputed = (sums.where((F.col("claimed") > 0) & (claimed > attributed))
                .join(sums.where("has_attribution").select("campaign", "week_name").distinct(), ["campaign", "week_name"], "left_semi")
                .withColumns({"attributed": attributed, "unconfirmed": (claimed - attributed).cast(kpi.TOTAL)}))
    return disputed.select(*keys, "claimed", "attributed", "unconfirmed", "spend",
                           ratio(F.col("spend").cast("double") * F.col("unconfirmed").cast("double"), "claimed").alias("disputed_spend"))
