"""Entry points of the marketing jobs. They read ``crm_leads``, ``crm_deals`` and ``ad_reports``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of
from tallymill.plans.marketing import ads, insights, junk_model, refresh, reports
from tallymill.plans.marketing.channels import (
    DAILY_RULES,
    MONTHLY_RULES,
    match_channel,
    attribute_deals,
    attribute_leads,
)
from tallymill.plans.marketing.funnel import count_deals, build_crm_funnel
from tallymill.sources.warehouse import Inputs, Outputs


def marketing_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None
) -> DataFrame:
    """Publish the funnel, channel reports and sales table, resuming an interrupted run if inputs are unchanged."""
    return refresh.refresh(
        Inputs(spark, input_dir),
        Outputs(spark, output_dir),
        run_time or datetime.now(UTC),
    )


def lead_channels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lead's marketing channel under the default, monthly and daily keyword rules."""
    source_text = F.col("source_text")
    return attribute_leads(Inputs(spark, input_dir).read("crm_leads")).select(
        "id",
        source_text,
        "channel",
        match_channel(source_text, MONTHLY_RULES).alias("monthly_channel"),
        match_channel(source_text, DAILY_RULES).alias("daily_channel"),
    )


def deal_channels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every deal with the channel of each lead that converted to it."""
    return attribute_deals(*Inputs(spark, input_dir).read_all("crm_deals", "crm_leads"))


def monthly_lead_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total, junk and duplicate leads per month and channel, including undated and unattributed leads."""
    leads = Inputs(spark, input_dir).read("crm_leads")
    return reports.monthly_layout(reports.count_monthly_leads(leads))


def monthly_deal_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count deals and signed customers per month and channel, including undated and unattributed deals."""
    return reports.monthly_layout(
        count_deals(deal_channels(spark, input_dir), month_of)
    )


def monthly_crm_funnel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    complete: bool = False
) -> DataFrame:
    """Publish the monthly funnel per channel, along with the attributed leads and deals and their counts."""
    leads, deals = Inputs(spark, input_dir).read_all("crm_leads", "crm_deals")
    outputs = Outputs(spark, output_dir)
    funnel = build_crm_funnel(
        *refresh.write_monthly_counts(leads, deals, outputs), complete
    )
    return outputs.table("monthly_crm_funnel").replace(reports.monthly_layout(funnel))


def daily_crm_funnel(
    spark: SparkSession, input_dir: str, *, complete: bool = False
) -> DataFrame:
    """Build the funnel per day and channel, including days and channels without ad spend."""
    leads, deals = Inputs(spark, input_dir).read_all("crm_leads", "crm_deals")
    return reports.daily_funnel(leads, deals, complete).withColumnsRenamed(
        {"period": "date", "channel": "source_or_campaign"}
    )


def daily_ad_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute impressions, clicks and cost per paid channel and day, across the five ad feeds."""
    return reports.daily_ad_kpis(Inputs(spark, input_dir).read("ad_reports"))


def daily_marketing_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    complete: bool = False
) -> DataFrame:
    """Publish each paid channel's daily spend with its funnel and cost per lead."""
    tables = Inputs(spark, input_dir).read_all("crm_leads", "crm_deals", "ad_reports")
    report = reports.daily_marketing_report(*tables, complete)
    return Outputs(spark, output_dir).table("daily_marketing_report").replace(report)


def complete_daily_marketing_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily report for every day with ads, including social deals and filling missing counts with 0."""
    tables = Inputs(spark, input_dir).read_all("crm_leads", "crm_deals", "ad_reports")
    report = reports.daily_marketing_report(*tables, complete=True)
    return (
        Outputs(spark, output_dir)
        .table("complete_daily_marketing_report")
        .replace(report)
    )


def performance_max_report(
    spark: SparkSession, input_dir: str, *, complete: bool = False
) -> DataFrame:
    """Performance Max per month: spend and rates beside the whole funnel."""
    leads, deals, ad_reports = Inputs(spark, input_dir).read_all(
        "crm_leads", "crm_deals", "ad_reports"
    )
    funnel = build_crm_funnel(
        reports.count_monthly_leads(leads),
        count_deals(attribute_deals(deals, leads), month_of),
        complete,
    )
    return reports.monthly_funnel_report(funnel, ad_reports)


def display_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly spend, click rates and cost per lead for the display network."""
    return _build_lead_report(spark, input_dir, "display_report")


def search_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly spend, click rates and cost per lead for search ads."""
    return _build_lead_report(spark, input_dir, "search_report")


def discovery_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly spend, click rates and cost per lead for Discovery ads."""
    return _build_lead_report(spark, input_dir, "discovery_report")


def video_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report monthly spend, click rates and cost per lead for video ads."""
    return _build_lead_report(spark, input_dir, "video_report")


def social_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report combined monthly Facebook and Instagram spend against Facebook leads only."""
    return _build_lead_report(spark, input_dir, "social_report")


def social_monthly_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum monthly impressions and spend for social lead generation campaigns."""
    return ads.social_lead_totals(Inputs(spark, input_dir).read("ad_reports"))


def instagram_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum monthly impressions for social lead generation campaigns whose name contains an Instagram keyword."""
    return ads.instagram_impressions(Inputs(spark, input_dir).read("ad_reports"))


def unlabelled_objectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the objectives of social campaigns whose name contains neither Facebook nor Instagram."""
    return ads.unlabelled_objectives(Inputs(spark, input_dir).read("ad_reports"))


def campaign_spend_rank(
    spark: SparkSession, input_dir: str, *, length: int = 10
) -> DataFrame:
    """Return the top campaigns by cost per feed and month, each with its share of the group's total cost."""
    return ads.campaign_spend_rank(Inputs(spark, input_dir).read("ad_reports"), length)


def channel_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report cost and funnel counts per month and channel, including groups the published reports omit."""
    return reports.channel_scorecard(
        *Inputs(spark, input_dir).read_all("crm_leads", "crm_deals", "ad_reports")
    )


def lead_cohort_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute deal and customer conversions and median days to a deal for each monthly lead cohort."""
    return insights.lead_cohort_conversion(
        *Inputs(spark, input_dir).read_all("crm_leads", "crm_deals")
    )


def unattributed_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count leads for each source that matches no channel rule."""
    return insights.unattributed_sources(Inputs(spark, input_dir).read("crm_leads"))


def spend_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the additional leads associated with one more unit of daily spend, per channel."""
    return insights.spend_response(*_read_leads_and_ads(spark, input_dir))


def junk_lead_scores(
    spark: SparkSession, input_dir: str, *, test_from: date = junk_model.TEST_FROM
) -> DataFrame:
    """Predict each lead's junk probability with a model trained on leads created before ``test_from``."""
    return junk_model.junk_lead_scores(
        Inputs(spark, input_dir).read("crm_leads"), test_from
    )


def _read_leads_and_ads(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return Inputs(spark, input_dir).read_all("crm_leads", "ad_reports")


def _build_lead_report(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    leads, ad_reports = _read_leads_and_ads(spark, input_dir)
    return reports.monthly_lead_report(
        reports.count_monthly_leads(leads), ad_reports, reports.LEAD_REPORTS[name]
    )
