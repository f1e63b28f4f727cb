"""Attribution of leads and deals to marketing channels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import parse_id
from tallymill.functions.text import first_matching_label, contains_any_keyword
from tallymill.operators.skew import join_skewed

ChannelRules = Mapping[str, Sequence[str]]

SOCIAL = "Facebook & Instagram"

# Keywords that identify each channel, in priority order. "_" is a single-character wildcard.
CHANNEL_RULES: ChannelRules = {
    "Instagram": ("Instagram", "instagram"),
    "Facebook": ("Facebook", "facebook"),
    "Snapchat": ("Snapchat", "snapchat"),
    "Discovery": ("Discovery",),
    "Performance Max": ("Performance_Max",),
    "Youtube": ("Youtube", "YouTube"),
    "GDN": ("GDN", "Display"),
    "Search Ads": ("Search", "search"),
}
# The monthly reports match only the capitalized spelling of Snapchat.
MONTHLY_RULES: ChannelRules = {**CHANNEL_RULES, "Snapchat": ("Snapchat",)}
# The daily reports treat Facebook and Instagram as one channel because their spend comes in one feed.
DAILY_RULES: ChannelRules = {
    SOCIAL: (*CHANNEL_RULES["Instagram"], *CHANNEL_RULES["Facebook"]),
    **{
        name: keywords
        for name, keywords in CHANNEL_RULES.items()
        if name not in ("Instagram", "Facebook")
    },
}

# CRM values for the junk and duplicate lead statuses, and for the deal stage that marks a customer.
JUNK_STATUS = "Junk Lead"
DUPLICATE_STATUS = "Duplicated"
SIGNED_STAGE = "Contract Signed-توقيع العقد"


def source_text() -> Column:
    """Return the lead source, falling back to the campaign if it is null. An empty source does not fall back."""
    return F.coalesce("lead_source", "custom_campaign")


def converted_deal_id() -> Column:
    """Parse the ID of the deal a lead converted to. Padded or malformed values become null."""
    return parse_id(F.col("converted_detail_deal"))


def match_channel(text: Column, rules: ChannelRules = CHANNEL_RULES) -> Column:
    """Return the first channel with a keyword in ``text``, or null if none matches."""
    return first_matching_label(
        {
            channel: contains_any_keyword(text, *keywords)
            for channel, keywords in rules.items()
        }
    )


def attribute_leads(leads: DataFrame, rules: ChannelRules = CHANNEL_RULES) -> DataFrame:
    """Add ``source_text`` and ``channel`` to every lead."""
    return leads.withColumn("source_text", source_text()).withColumn(
        "channel", match_channel(F.col("source_text"), rules)
    )


def get_converted_leads(
    leads: DataFrame, rules: ChannelRules = CHANNEL_RULES
) -> DataFrame:
    """Return the leads that reference a deal ID, whether or not that deal exists."""
    # The null check on the raw column is pushed down to the scan, which avoids parsing most leads.
    converted_leads = leads.filter(
        F.col("converted_detail_deal").isNotNull() & converted_deal_id().isNotNull()
    )
    return attribute_leads(converted_leads, rules).select(
        converted_deal_id().alias("deal_id"),
        F.col("id").alias("lead_id"),
        F.col("created_time").alias("lead_time"),
        "channel",
    )


def get_deal_outcomes(deals: DataFrame) -> DataFrame:
    return deals.select(
        F.col("id").alias("deal_id"),
        "created_time",
        F.col("stage").eqNullSafe(SIGNED_STAGE).alias("is_customer"),
    )


def attribute_deals(
    deals: DataFrame, leads: DataFrame, rules: ChannelRules = CHANNEL_RULES
) -> DataFrame:
    """Return one row per deal and converted lead, with the lead's channel. A deal without a lead has one row."""
    attributed = join_skewed(
        get_converted_leads(leads, rules),
        get_deal_outcomes(deals),
        ["deal_id"],
        "right",
    )
    return attributed.select(
        "deal_id", "lead_id", "created_time", "channel", "is_customer"
    )
