"""Streaming transformations of leads, deals and ad reports."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.sizing import get_shuffle_partitions
from tallymill.operators.skew import find_hot_key_hashes
from tallymill.plans.marketing.ads import ad_cost
from tallymill.plans.marketing.channels import get_converted_leads

FEED_DAY_KEY = ["feed", "report_date"]


def aggregate_by_feed(ads_df: DataFrame) -> DataFrame:
    """Deduplicate rows and sum traffic and cost per feed and day. The state store holds one digest per distinct row."""

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch to limit skew, since the shuffle sends all copies of a row to one task."""
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), json_options), 256)).alias(
        "digest"
    )
    hashed_df = ads_df.select(
        digest,
        *FEED_DAY_KEY,
        "impressions",
        "clicks",
        ad_cost().cast("decimal(38,6)").alias("cost")
    )
    return (
        hashed_df.mapInArrow(deduplicate_within_batches, hashed_df.schema)
        .dropDuplicates(["digest"])
        .groupBy(FEED_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(name).alias(name) for name in ("impressions", "clicks", "cost"))
        )
    )


def hot_deals(leads_df: DataFrame) -> DataFrame:
    """Return one row with the hashes of skewed deal IDs (``fingerprints``) and the salt bucket count (``slices``)."""
    hot_key_hashes = F.lit(
        find_hot_key_hashes(get_converted_leads(leads_df).select("deal_id"))
    ).cast("array<bigint>")
    return leads_df.sparkSession.range(1).select(
        hot_key_hashes.alias("fingerprints"),
        F.lit(get_shuffle_partitions(leads_df)).alias("slices"),
    )


def join_leads_to_deals(
    leads_df: DataFrame,
    deals_df: DataFrame,
    hot_key_hashes: Sequence[int],
    num_salts: int,
) -> DataFrame:
    """Join the lead and deal streams on deal ID, regardless of arrival order.

    Only leads that reference a deal enter the state store. AQE skew handling doesn't apply to streams, so
    deals in ``hot_key_hashes`` are replicated ``num_salts`` times and their leads are salted across the replicas.
    """
    salt_count = F.when(
        F.xxhash64("deal_id").isin(list(hot_key_hashes)), num_salts
    ).otherwise(1)
    salted_leads_df = get_converted_leads(leads_df).withColumn(
        "slice", F.pmod(F.hash("lead_id"), salt_count)
    )
    deal_times_df = deals_df.select(
        F.col("id").alias("deal_id"), F.col("created_time").alias("deal_time")
    )
    replicated_deals_df = deal_times_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_leads_df.join(replicated_deals_df, ["deal_id", "slice"]).select(
        "lead_id", "deal_id", "channel", "lead_time", "deal_time"
    )
