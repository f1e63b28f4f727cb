"""Spend, impressions and clicks per channel, from five ad feeds that share one table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of, year_and_month
from tallymill.functions.numeric import MONEY_TOTAL, from_micros, ratio
from tallymill.functions.text import any_of, contains_any_keyword
from tallymill.operators import sizing
from tallymill.operators.ranking import top_ranks
from tallymill.operators.skew import with_group_totals
from tallymill.plans.marketing.channels import SOCIAL
from tallymill.plans.marketing.funnel import Grain


@dataclass(frozen=True)
class PaidChannel:
    """A channel with ad spend, defined by its source feed and a filter on that feed's rows."""

    name: str
    feed: str
    selects: Callable[[], Column] = lambda: F.lit(True)

    def owns_row(self) -> Column:
        return (F.col("feed") == self.feed) & self.selects()


# The campaign names, networks and objectives that identify each channel on the ad platforms.
PERFORMANCE_MAX = PaidChannel(
    "Performance Max",
    "campaign",
    lambda: contains_any_keyword(F.col("campaign_name"), "Leads-Performance Max"),
)
DISPLAY = PaidChannel(
    "GDN",
    "campaign",
    lambda: contains_any_keyword(F.col("campaign_name"), "Display_Network"),
)
VIDEO = PaidChannel("Youtube", "video")
SEARCH = PaidChannel(
    "Search Ads",
    "account",
    lambda: F.col("ad_network_type").isin("SEARCH", "SEARCH_PARTNERS"),
)
DISCOVERY = PaidChannel(
    "Discovery",
    "ad_group",
    lambda: contains_any_keyword(F.col("campaign_name"), "Discovery"),
)
SOCIAL_LEAD_ADS = PaidChannel(
    SOCIAL, "social", lambda: F.col("objective").isin("CONVERSIONS", "LEAD_GENERATION")
)

PAID_CHANNELS = (PERFORMANCE_MAX, DISPLAY, VIDEO, SEARCH, DISCOVERY, SOCIAL_LEAD_ADS)


def ad_cost() -> Column:
    """Return a row's exact cost. The social feed reports currency units; the others report micros."""
    is_social = F.col("feed") == SOCIAL_LEAD_ADS.feed
    return F.when(is_social, F.col("spend")).otherwise(
        from_micros(F.col("cost_micros"))
    )


def traffic_totals() -> list[Column]:
    """Return aggregate expressions that sum ``impressions``, ``clicks`` and exact ``cost``."""
    return [
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(ad_cost()).cast("decimal(38,6)").alias("cost"),
    ]


def aggregate_by_channel(
    ads: DataFrame,
    grain: Grain,
    channels: Sequence[PaidChannel] = PAID_CHANNELS,
    date_col: str = "report_date",
) -> DataFrame:
    """Aggregate traffic and cost per period and channel in one scan. A row counts for every channel it matches."""
    matched_ads = ads.filter(
        any_of(channel.owns_row() for channel in channels) & F.col(date_col).isNotNull()
    )
    matched_channels = F.array(
        *(F.when(channel.owns_row(), channel.name) for channel in channels)
    )
    return (
        matched_ads.withColumn("channel", F.explode(matched_channels))
        .filter(F.col("channel").isNotNull())
        .groupBy(grain(date_col).alias("period"), "channel")
        .agg(*traffic_totals())
    )


def social_lead_totals(ads: DataFrame) -> DataFrame:
    """Sum monthly impressions and spend for social lead generation campaigns, latest year first."""
    return (
        ads.filter(SOCIAL_LEAD_ADS.owns_row())
        .groupBy(year_and_month("date_start"))
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        )
        .orderBy(F.desc_nulls_first("year"), "month")
    )


def instagram_impressions(ads: DataFrame) -> DataFrame:
    """Return ``social_lead_totals`` without spend, for campaigns whose name contains an Instagram keyword."""
    return social_lead_totals(
        ads.filter(contains_any_keyword(F.col("campaign_name"), "Instagram", "IG"))
    ).drop("spend")


def unlabelled_objectives(ads: DataFrame) -> DataFrame:
    """Return the distinct objectives of social campaigns whose name contains neither Facebook nor Instagram."""
    is_unlabelled = ~contains_any_keyword(
        F.col("campaign_name"), "Facebook", "Instagram"
    )
    return (
        ads.filter((F.col("feed") == SOCIAL_LEAD_ADS.feed) & is_unlabelled)
        .select("objective")
        .distinct()
    )


def campaign_spend_rank(ads: DataFrame, length: int = 10) -> DataFrame:
    """Return the top campaigns by cost per feed and month, each with its share of the group's total cost."""
    keys = ["feed", "month"]
    costs = ads.select(
        "feed",
        month_of("report_date").alias("month"),
        "campaign_name",
        ad_cost().alias("cost"),
    )
    campaign_costs = sizing.materialize_if_large(
        costs.dropna()
        .groupBy(*keys, "campaign_name")
        .agg(F.sum("cost").cast("decimal(38,6)").alias("cost"))
    )
    ranked = top_ranks(
        with_group_totals(campaign_costs, keys, {"total": F.sum("cost")}),
        keys,
        "cost",
        length,
    )
    return ranked.select(
        *keys,
        "campaign_name",
        "cost",
        "rank",
        ratio(F.col("cost"), F.col("total")).alias("share")
    )
