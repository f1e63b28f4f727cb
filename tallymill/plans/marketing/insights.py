"""Marketing analyses: cohort conversion, unattributed lead sources and lead response to ad spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of, month_of
from tallymill.functions.numeric import null_to_zero, ratio
from tallymill.functions.statistics import correlation, nonzero_variance
from tallymill.operators.skew import join_skewed
from tallymill.plans.marketing.channels import (
    DAILY_RULES,
    match_channel,
    get_deal_outcomes,
    attribute_leads,
    converted_deal_id,
)
from tallymill.plans.marketing.funnel import count_leads
from tallymill.plans.marketing.reports import daily_ad_kpis


def lead_cohort_conversion(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute deal and customer conversions and median days to a deal, per lead creation month and channel.

    Leads are pre-aggregated by days to conversion. The exact median is then computed from this
    frequency table, whose size is bounded by the date range.
    """
    cohort_keys = ["cohort_month", "channel"]
    dated_leads = attribute_leads(
        leads.filter(F.col("created_time").isNotNull())
    ).select(
        converted_deal_id().alias("deal_id"),
        day_of("created_time").alias("lead_day"),
        "channel",
    )
    conversion_lag_counts = (
        join_skewed(dated_leads, get_deal_outcomes(deals), ["deal_id"], "left")
        .withColumns(
            {
                "cohort_month": month_of("lead_day"),
                "days": F.datediff(day_of("created_time"), "lead_day"),
            }
        )
        .groupBy(*cohort_keys, "days")
        .agg(
            F.count("*").alias("leads"),
            F.count("is_customer").alias("converted"),
            F.count_if("is_customer").alias("customers"),
        )
    )
    return conversion_lag_counts.groupBy(cohort_keys).agg(
        *(F.sum(name).alias(name) for name in ("leads", "converted", "customers")),
        ratio(F.sum("converted"), F.sum("leads")).alias("conversion_rate"),
        F.percentile("days", 0.5, F.col("leads")).alias("median_days"),
    )


def unattributed_sources(leads: DataFrame) -> DataFrame:
    """Count unattributed leads per source text, and how many of them could be attributed by campaign."""
    total_leads = leads.agg(F.count("*")).scalar()
    return (
        attribute_leads(leads)
        .filter(F.col("channel").isNull())
        .groupBy("source_text")
        .agg(
            F.count("*").alias("leads"),
            F.count(match_channel(F.col("custom_campaign"))).alias("recoverable"),
        )
        .withColumn("share", ratio(F.col("leads"), total_leads))
    )


def spend_response(leads: DataFrame, ads: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of daily leads on daily budget for each channel."""
    daily_leads = count_leads(attribute_leads(leads, DAILY_RULES), day_of).select(
        F.col("channel").alias("campaign"), F.col("period").alias("date"), "lead_count"
    )
    observations = (
        daily_ad_kpis(ads)
        .filter(F.col("budget").isNotNull())
        .join(daily_leads, ["campaign", "date"], "left")
        .select(
            "campaign",
            "budget",
            null_to_zero("lead_count").cast("double").alias("leads"),
        )
    )
    slope = F.try_divide(F.covar_samp("budget", "leads"), nonzero_variance("budget"))
    return observations.groupBy("campaign").agg(
        F.count("*").alias("days"),
        slope.alias("slope"),
        (F.avg("leads") - slope * F.avg("budget")).alias("intercept"),
        F.pow(correlation("budget", "leads"), 2).alias("r_squared"),
    )
