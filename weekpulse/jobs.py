"""Ready-to-run weekly jobs: each takes a session and the folder holding the raw tables.

Every function reads the Parquet tables it needs from ``folder`` (one
``<name>.parquet`` per table) and returns the job's result as a DataFrame.  Most
are lazy; jobs that publish, rank or reuse a table write it when they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse.operators.reuse import materialize
from weekpulse.plans import attribution, audits, channels, hits, kpi, publish, sheets, spend
from weekpulse.session import new_run_dir
from weekpulse.sources.catalog import save_table
from weekpulse.sources.tables import Tables


# ------------------------------------------------------------- vendor ETL


def campaign_week_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered, inclusive seven-day reporting weeks of every campaign."""
    from weekpulse.operators.calendar import week_calendar

    return week_calendar(Tables(spark, folder).campaign_settings)


def everflow_weekly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Everflow payouts summed per campaign week and affiliate."""
    t = Tables(spark, folder)
    return spend.everflow_weekly_spend(t.everflow_payouts, t.campaign_settings)


def squaredance_spend_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Squaredance rows labelled with the week in their file name."""
    t = Tables(spark, folder)
    return spend.squaredance_spend_rows(t.squaredance_spend, t.campaign_settings)


def rockerbox_weekly_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rockerbox audience files merged into weekly attribution per affiliate."""
    t = Tables(spark, folder)
    return attribution.rockerbox_weekly_attribution(t.rockerbox_rows, t.campaign_settings)


def northbeam_weekly_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Northbeam daily rows summed into weekly attribution per affiliate."""
    t = Tables(spark, folder)
    return attribution.northbeam_weekly_attribution(t.northbeam_rows, t.campaign_settings)


def northbeam_resolution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How Northbeam rows were attributed to an affiliate, or why not, per campaign."""
    t = Tables(spark, folder)
    return attribution.northbeam_resolution_audit(t.northbeam_rows, t.campaign_settings)


def iso_week_spend_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Everflow spend by ISO week and affiliate, without test partners or zero payouts.

    Saved as a table, then replaced by a copy ordered by week and affiliate.
    """
    return publish.publish_iso_week_spend_ledger(spark, Tables(spark, folder).everflow_payouts,
                                                 new_run_dir(spark, "iso-ledger"))


def compiled_spend_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Squaredance rows with clean names and ISO weeks, without zero spend, saved as an ordered table."""
    t = Tables(spark, folder)
    return publish.publish_compiled_spend_ledger(spark, t.squaredance_spend, t.campaign_settings,
                                                 new_run_dir(spark, "compiled-ledger"))


def custom_period_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Everflow rows labelled with custom reporting periods."""
    return spend.custom_period_ledger(Tables(spark, folder).everflow_payouts)


def custom_period_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Everflow spend per custom period and affiliate."""
    return spend.custom_period_spend_totals(spend.custom_period_ledger(Tables(spark, folder).everflow_payouts))


# ------------------------------------------------------------- KPI report


def campaign_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly KPI job: one row per campaign, calendar week and affiliate.

    Counts the rows each source reads and drops, saves the KPI table and
    writes one CSV folder per campaign; returns the saved table.
    """
    return publish.publish_weekly_kpis(spark, Tables(spark, folder), new_run_dir(spark, "weekly-kpi"))


def _kpi(spark, folder, branches: int = 1) -> tuple[Tables, DataFrame]:
    """The KPI report for an analysis; written once and read back when several branches read it."""
    t = Tables(spark, folder)
    report = kpi.campaign_kpi_report(t)
    return t, materialize(report) if branches > 1 else report


def traffic_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs per campaign week and traffic source."""
    return kpi.traffic_source_kpis(_kpi(spark, folder)[1])


def attribution_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows whose new-customer figures exceed the all-customer ones."""
    return kpi.attribution_consistency_check(_kpi(spark, folder)[1])


def unmapped_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    """Reported affiliates without a traffic source, ranked by spend."""
    t, report = _kpi(spark, folder)
    return kpi.unmapped_affiliates(report, t.traffic_sources)


def affiliate_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each affiliate's share of its campaign week's revenue and spend."""
    return kpi.affiliate_revenue_share(_kpi(spark, folder)[1])


def affiliate_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and affiliate totals over all reported weeks."""
    return kpi.affiliate_lifetime_summary(_kpi(spark, folder)[1])


def portfolio_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over all campaigns per calendar week start date."""
    return kpi.portfolio_weekly_totals(_kpi(spark, folder)[1])


def campaign_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over all affiliates per campaign week with the nCAC change."""
    return kpi.campaign_weekly_rollup(_kpi(spark, folder)[1])


def affiliate_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per affiliate and week: changes, nCAC zone and flags beside campaign totals."""
    return kpi.affiliate_trend_report(_kpi(spark, folder, branches=2)[1])


def zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates per nCAC zone per campaign week."""
    return kpi.zone_summary(kpi.affiliate_trend_report(_kpi(spark, folder, branches=2)[1]))


def affiliate_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The two lowest- and two highest-nCAC affiliates per campaign week."""
    return kpi.affiliate_leaderboard(_kpi(spark, folder, branches=2)[1])


def ncac_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate nCAC median and 90th percentile per campaign week."""
    return kpi.ncac_quantiles_approx(_kpi(spark, folder)[1])


def affiliate_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The affiliates of each campaign that improved or declined most in its latest week, with a Markdown summary each."""
    return publish.publish_executive_summaries(spark, _kpi(spark, folder, branches=2)[1], new_run_dir(spark, "executive-summary"))


def campaign_channel_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The best and worst traffic sources of each campaign's latest week, with a chat message each."""
    return publish.publish_campaign_channel_digest(spark, _kpi(spark, folder)[1], new_run_dir(spark, "campaign-digest"))


def campaign_spend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign week, the share of spend whose affiliate has attribution."""
    return kpi.campaign_spend_coverage(kpi.KpiInputs(Tables(spark, folder)))


def affiliate_spend_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly spend per campaign and affiliate on both networks and its week-over-week change."""
    return kpi.affiliate_spend_week_over_week(kpi.KpiInputs(Tables(spark, folder)))


def ncac_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each affiliate's part in the weekly change of its campaign's cost per new customer."""
    return kpi.ncac_change_drivers(_kpi(spark, folder, branches=2)[1])


def affiliate_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, conversions and conversion rate per campaign, week and affiliate."""
    return hits.affiliate_conversion_rate(Tables(spark, folder).affiliate_hits)


def campaign_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's latest hits and conversion rate, with a short Markdown report."""
    return hits.campaign_traffic_report(hits.affiliate_conversion_rate(Tables(spark, folder).affiliate_hits))


def cost_per_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and conversions per hit for each KPI row."""
    t, report = _kpi(spark, folder)
    return kpi.cost_per_hit(report, hits.affiliate_conversion_rate(t.affiliate_hits))


# ------------------------------------------------------------- channel report


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's percentage of the week's revenue."""
    return channels.channel_revenue_share(Tables(spark, folder).channel_weeks)


def channel_metric_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Derived channel metrics recomputed, with an nCAC agreement flag."""
    return channels.channel_metric_recompute(Tables(spark, folder).channel_weeks)


def channel_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week revenue and nCAC change per channel."""
    return channels.channel_week_over_week(Tables(spark, folder).channel_weeks)


def channel_trend_since_start(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and nCAC change since each channel's first week with a value."""
    return channels.channel_trend_since_start(Tables(spark, folder).channel_weeks)


def channel_biggest_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Largest revenue gains and losses of the latest week."""
    return channels.channel_biggest_movers(Tables(spark, folder).channel_weeks)


def channel_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose revenue change is far from the week's peers."""
    return channels.channel_outliers(Tables(spark, folder).channel_weeks)


def channel_digest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest week's best and worst channels on revenue change and nCAC, with the chat message.

    The channel table is saved as a queryable table first; the picks are
    computed from it and the message is written as a text file.
    """
    out = new_run_dir(spark, "channel-digest")
    table = save_table(Tables(spark, folder).channel_weeks, "channel_weeks_report", f"{out}/tables/channel_weeks")
    return publish.publish_channel_digest(spark, table, out)


def channel_digest_history(spark: SparkSession, folder: str) -> DataFrame:
    """The digest picks for every week."""
    return channels.channel_digest_history(Tables(spark, folder).channel_weeks)


def weekly_channel_digest_message(spark: SparkSession, folder: str) -> DataFrame:
    """The chat message about every week's best and worst channels."""
    return channels.weekly_digest_lines(Tables(spark, folder).channel_weeks)


def channel_metric_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every channel's rank per week and metric."""
    return channels.channel_metric_ranks(Tables(spark, folder).channel_weeks)


def channel_spend_response(spark: SparkSession, folder: str) -> DataFrame:
    """What one more new customer costs on each channel, beside the average cost."""
    return channels.channel_spend_response(Tables(spark, folder).channel_weeks)


def weekly_report_narrative(spark: SparkSession, folder: str) -> DataFrame:
    """Templated analysis, budget advice and chat summary for every week."""
    return channels.weekly_report_narrative(Tables(spark, folder).channel_weeks)


# ------------------------------------------------------------- sheets


def sheet_grid_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet grids as one row per company row and period."""
    return sheets.sheet_grid_to_long(Tables(spark, folder).sheet_cells)


def sheet_last_two_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet row's last two periods, change and growth."""
    return sheets.sheet_last_two_periods(Tables(spark, folder).sheet_cells)


def sheet_top_growers(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook the companies with the highest and lowest growth."""
    return sheets.sheet_top_growers(sheets.sheet_last_two_periods(Tables(spark, folder).sheet_cells))


def account_growth_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, a chat message on every company's last two periods."""
    return sheets.account_growth_update(sheets.sheet_last_two_periods(Tables(spark, folder).sheet_cells))


# ------------------------------------------------------------- audits


def export_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, used and dropped per source and campaign."""
    return audits.export_row_accounting(Tables(spark, folder))


def bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable export rows written to a quarantine folder, counted per source, campaign, file and reason."""
    return publish.publish_quarantine(spark, Tables(spark, folder), new_run_dir(spark, "quarantine"))


def duplicate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per source, campaign and file."""
    return audits.duplicate_export_rows(Tables(spark, folder))


def late_payout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Everflow spend that arrived in a late export file, per campaign week."""
    t = Tables(spark, folder)
    return audits.late_payout_report(t.everflow_payouts, t.campaign_settings)


def kpi_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows that late Everflow payouts changed after their week was reported."""
    return audits.kpi_restatement_report(kpi.KpiInputs(Tables(spark, folder)))


def payout_dispute_list(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates that claim more conversions than attribution confirms, with the spend at stake."""
    return audits.payout_dispute_list(kpi.KpiInputs(Tables(spark, folder)))


def affiliate_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliate ids with more than one name across the networks."""
    t = Tables(spark, folder)
    return audits.affiliate_name_conflicts(t.everflow_payouts, t.squaredance_spend)


def missing_export_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar weeks lacking spend or attribution rows."""
    t = Tables(spark, folder)
    return audits.missing_export_weeks(t, kpi.KpiInputs(t))


def cross_network_affiliates(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliates paid by both networks in the same campaign week."""
    return audits.cross_network_affiliates(kpi.KpiInputs(Tables(spark, folder)))


def unattributed_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend without attribution that the KPI report drops."""
    return audits.unattributed_spend(kpi.KpiInputs(Tables(spark, folder)))


def spend_by_network_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per campaign week and affiliate network."""
    return audits.spend_by_network_weekly(kpi.KpiInputs(Tables(spark, folder)))


def active_affiliates_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct Everflow affiliates per campaign week."""
    t = Tables(spark, folder)
    return audits.active_affiliates_approx(t.everflow_payouts, t.campaign_settings)


# ------------------------------------------------------------- tables and SQL


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, counts and sample values of every column of the nine raw tables."""
    from weekpulse.schemas import RAW_TABLES
    from weekpulse.sources.catalog import profile_tables

    t = Tables(spark, folder)
    return profile_tables(spark, {name: t.table(name) for name in RAW_TABLES})


# The ad hoc question the weekly report starts from: channel totals per week.
WEEKLY_CHANNEL_TOTALS_QUERY = """
SELECT week, count(*) AS channels, sum(spend) AS spend, sum(revenue_from_all_customers) AS revenue,
       sum(new_customers) AS new_customers, try_divide(sum(spend), sum(new_customers)) AS ncac
FROM channel_weeks GROUP BY week"""


def readonly_sql_query(spark: SparkSession, folder: str, sql: str = WEEKLY_CHANNEL_TOTALS_QUERY) -> DataFrame:
    """Register the channel table and run an ad hoc query that may only read."""
    from weekpulse.sources.catalog import run_readonly_sql

    Tables(spark, folder).channel_weeks.createOrReplaceTempView("channel_weeks")
    return run_readonly_sql(spark, sql)
