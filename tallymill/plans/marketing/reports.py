"""Channel reports that join ad spend to funnel counts.

Spend and counts are each aggregated to one row per period and channel before joining, so the joins
stay small regardless of input size.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of, month_of, year_and_month
from tallymill.functions.numeric import null_to_zero, ratio, rounded_ratio
from tallymill.plans.marketing.ads import (
    DISCOVERY,
    DISPLAY,
    PERFORMANCE_MAX,
    SEARCH,
    SOCIAL_LEAD_ADS,
    VIDEO,
    PaidChannel,
    aggregate_by_channel,
)
from tallymill.plans.marketing.channels import (
    CHANNEL_RULES,
    DAILY_RULES,
    MONTHLY_RULES,
    SOCIAL,
    attribute_deals,
    attribute_leads,
)
from tallymill.plans.marketing.funnel import (
    DEAL_COUNTS,
    GROUP_KEYS,
    LEAD_COUNTS,
    count_deals,
    count_leads,
    build_crm_funnel,
)

# Maps a measure name to a predicate for the rows where it is rounded to two decimal places.
RoundingRule = Callable[[str], Column]

ALL_MEASURES = ("ctr", "budget", "cpc", "conv", "cpl")
COST_MEASURES = ("budget", "cpc")
UNATTRIBUTED = "Unattributed"


class LeadReport(NamedTuple):
    """Monthly report configuration: the channel, the measures to round and the date column to group ads by."""

    channel: PaidChannel
    rounded: Collection[str]
    dated_by: str = "report_date"


LEAD_REPORTS = {
    "display_report": LeadReport(DISPLAY, ALL_MEASURES),
    "search_report": LeadReport(SEARCH, COST_MEASURES),
    "discovery_report": LeadReport(DISCOVERY, COST_MEASURES),
    "video_report": LeadReport(VIDEO, COST_MEASURES),
    "social_report": LeadReport(
        replace(SOCIAL_LEAD_ADS, name="Facebook"), rounded=(), dated_by="date_start"
    ),
}


def daily_ad_kpis(ads: DataFrame) -> DataFrame:
    """Compute impressions, clicks, click-through rate, budget and cost per click for each channel and day."""
    return aggregate_by_channel(ads, day_of).select(
        *_campaign_and_date(), *_ad_measures(_daily_rounding)
    )


def daily_funnel(
    leads: DataFrame, deals: DataFrame, complete: bool = False
) -> DataFrame:
    """Build the funnel per day and channel.

    The published funnel attributes deals to Facebook and Instagram separately, so they never match
    the combined social channel. The ``complete`` funnel attributes them to the combined channel.
    """
    return build_crm_funnel(
        count_leads(attribute_leads(leads, DAILY_RULES), day_of),
        count_deals(
            attribute_deals(deals, leads, DAILY_RULES if complete else CHANNEL_RULES),
            day_of,
        ),
        complete,
    )


def daily_marketing_report(
    leads: DataFrame, deals: DataFrame, ads: DataFrame, complete: bool = False
) -> DataFrame:
    """Inner join the ``daily_ad_kpis`` measures to ``daily_funnel`` on day and channel.

    If ``complete`` is set, keep every day with ads and fill missing counts with 0.
    """
    spend = aggregate_by_channel(ads, day_of)
    funnel = daily_funnel(leads, deals, complete)
    if complete:
        joined = spend.join(funnel, GROUP_KEYS, "left").fillna(
            0, LEAD_COUNTS + DEAL_COUNTS
        )
    else:
        joined = spend.join(funnel, GROUP_KEYS)
    return joined.select(*_campaign_and_date(), *_full_report_columns(_daily_rounding))


def count_monthly_leads(leads: DataFrame) -> DataFrame:
    return count_leads(attribute_leads(leads, MONTHLY_RULES), month_of)


def monthly_layout(counts: DataFrame) -> DataFrame:
    measure_cols = [name for name in counts.columns if name not in GROUP_KEYS]
    return counts.select(
        *year_and_month("period"),
        F.col("channel").alias("source_or_campaign"),
        *measure_cols,
    )


def monthly_funnel_report(
    funnel: DataFrame, ads: DataFrame, channel: PaidChannel = PERFORMANCE_MAX
) -> DataFrame:
    """Join one channel's monthly spend and rates to the monthly funnel from ``build_crm_funnel``."""
    return (
        aggregate_by_channel(ads, month_of, [channel])
        .join(funnel, GROUP_KEYS)
        .select(
            F.col("channel").alias("campaign"),
            *year_and_month("period"),
            *_full_report_columns(_round_only(ALL_MEASURES)),
        )
    )


def monthly_lead_report(
    lead_counts: DataFrame, ads: DataFrame, report: LeadReport
) -> DataFrame:
    """Join one channel's monthly spend and rates to the lead counts from ``count_monthly_leads``."""
    should_round = _round_only(report.rounded)
    return (
        aggregate_by_channel(ads, month_of, [report.channel], report.dated_by)
        .join(lead_counts, GROUP_KEYS)
        .select(
            *year_and_month("period"),
            *_ad_measures(should_round),
            F.col("lead_count").alias("leads"),
            *_lead_measures(should_round),
        )
    )


def channel_scorecard(leads: DataFrame, deals: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute unrounded monthly cost and funnel measures for every channel with a lead, deal or ad."""
    unioned = (
        count_leads(attribute_leads(leads, DAILY_RULES), month_of)
        .unionByName(
            count_deals(attribute_deals(deals, leads, DAILY_RULES), month_of),
            allowMissingColumns=True,
        )
        .unionByName(aggregate_by_channel(ads, month_of), allowMissingColumns=True)
    )
    totals = (
        unioned.filter(F.col("period").isNotNull())
        .groupBy(
            F.col("period").alias("month"),
            F.coalesce("channel", F.lit(UNATTRIBUTED)).alias("channel"),
        )
        .agg(
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in ["cost", *LEAD_COUNTS, *DEAL_COUNTS]
            )
        )
    )
    return totals.select(
        "month",
        "channel",
        "cost",
        F.col("lead_count").alias("leads"),
        _qualified_leads().alias("mql"),
        F.col("deal_count").alias("deals"),
        F.col("customer_count").alias("customers"),
        ratio(F.col("cost"), F.col("lead_count")).alias("cost_per_lead"),
        ratio(F.col("cost"), F.col("customer_count")).alias("cost_per_customer"),
    )


def _daily_rounding(measure: str) -> Column:
    return F.col("channel") != SOCIAL


def _round_only(measures: Collection[str]) -> RoundingRule:
    return lambda measure: F.lit(measure in measures)


def _campaign_and_date() -> list[Column]:
    return [F.col("channel").alias("campaign"), F.col("period").alias("date")]


def _qualified_leads() -> Column:
    return (
        F.col("lead_count") - F.col("junk_lead_count") - F.col("duplicated_lead_count")
    )


def _budget(should_round: RoundingRule) -> Column:
    return F.when(
        should_round("budget"), F.round("cost", 2).cast("decimal(38,6)")
    ).otherwise(F.col("cost"))


def _rate(
    measure: str, numerator: Column, denominator_col: str, should_round: RoundingRule
) -> Column:
    rounded = rounded_ratio(numerator, F.col(denominator_col), 2).cast("double")
    return (
        F.when(should_round(measure), rounded)
        .otherwise(ratio(numerator, F.col(denominator_col)))
        .alias(measure)
    )


def _ad_measures(should_round: RoundingRule) -> list[Column]:
    return [
        F.col("impressions"),
        F.col("clicks"),
        _rate("ctr", 100 * F.col("clicks"), "impressions", should_round),
        _budget(should_round).cast("double").alias("budget"),
        _rate("cpc", F.col("cost"), "clicks", should_round),
    ]


def _lead_measures(should_round: RoundingRule) -> list[Column]:
    """Return leads per 100 clicks and cost per lead. CPL uses the reported budget so readers can reproduce it."""
    return [
        _rate("conv", 100 * F.col("lead_count"), "clicks", should_round),
        _rate("cpl", _budget(should_round), "lead_count", should_round),
    ]


def _full_report_columns(should_round: RoundingRule) -> list[Column]:
    return [
        *_ad_measures(should_round),
        F.col("lead_count").alias("leads"),
        F.col("deal_count").alias("deals"),
        F.col("customer_count").alias("customers"),
        F.col("junk_lead_count").alias("junk_leads"),
        _qualified_leads().alias("mql"),
        *_lead_measures(should_round),
    ]
