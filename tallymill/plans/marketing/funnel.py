"""Counts of leads and deals per period and channel.

A ``grain`` truncates a timestamp to the first day of its period: ``day_of`` or ``month_of``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero, zero_to_null
from tallymill.operators.mutations import update_where
from tallymill.plans.marketing.channels import DUPLICATE_STATUS, JUNK_STATUS

Grain = Callable[[str], Column]

GROUP_KEYS = ["period", "channel"]
LEAD_COUNTS = ["lead_count", "junk_lead_count", "duplicated_lead_count"]
DEAL_COUNTS = ["deal_count", "customer_count"]


def count_leads(attributed_leads: DataFrame, grain: Grain) -> DataFrame:
    """Count total, junk and duplicate leads per period and channel, including null keys. Supports streaming."""
    status = F.col("lead_status")
    return attributed_leads.groupBy(
        grain("created_time").alias("period"), "channel"
    ).agg(
        F.count("*").alias("lead_count"),
        F.count_if(status == JUNK_STATUS).alias("junk_lead_count"),
        F.count_if(status == DUPLICATE_STATUS).alias("duplicated_lead_count"),
    )


def count_deals(attributed_deals: DataFrame, grain: Grain) -> DataFrame:
    """Count deals and customers by deal creation period and channel. A deal counts once per converted lead."""
    return attributed_deals.groupBy(
        grain("created_time").alias("period"), "channel"
    ).agg(
        F.count("*").alias("deal_count"),
        F.count_if("is_customer").alias("customer_count"),
    )


def complete_funnel(lead_counts: DataFrame, deal_counts: DataFrame) -> DataFrame:
    """Return the funnel counts for every group with a lead or a deal, filling missing counts with 0."""
    unioned = lead_counts.unionByName(deal_counts, allowMissingColumns=True)
    return unioned.groupBy(GROUP_KEYS).agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in LEAD_COUNTS + DEAL_COUNTS)
    )


def published_funnel(lead_counts: DataFrame, deal_counts: DataFrame) -> DataFrame:
    """Return the funnel counts as they appear in the published reports.

    Only groups with a junk lead are kept, and zero counts become null. If the period or channel
    is null, every column except the junk count is set to null.
    """
    funnel = lead_counts.filter(F.col("junk_lead_count") > 0).join(
        deal_counts, GROUP_KEYS, "left"
    )
    funnel = funnel.withColumns(
        {name: zero_to_null(F.col(name)) for name in LEAD_COUNTS + DEAL_COUNTS}
    )
    has_null_key = F.col("period").isNull() | F.col("channel").isNull()
    return update_where(
        funnel,
        has_null_key,
        {name: F.lit(None) for name in funnel.columns if name != "junk_lead_count"},
    )


def build_crm_funnel(
    lead_counts: DataFrame, deal_counts: DataFrame, complete: bool = False
) -> DataFrame:
    """Combine lead and deal counts using ``published_funnel``, or ``complete_funnel`` if ``complete`` is set."""
    return (complete_funnel if complete else published_funnel)(lead_counts, deal_counts)
