"""Entry points for the streaming jobs.

Tables and checkpoints are stored under ``output_dir``; rerunning a job with the same folder resumes
from its checkpoint. ``files_per_batch`` limits the micro-batch size when there is a backlog.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import day_of
from tallymill.plans.marketing.channels import DAILY_RULES, attribute_leads
from tallymill.plans.marketing.funnel import count_leads
from tallymill.plans.marketplace.skus import SKU_KEY, get_live_readings
from tallymill.plans.marketplace.snapshots import BROKEN_CRAWL_DAYS
from tallymill.plans.reviews.ingest import raw_archive
from tallymill.plans.reviews.responses import explode_reviews
from tallymill.plans.reviews.selection import as_review_table, first_reviews
from tallymill.plans.reviews.status import is_waiting
from tallymill.settings import DEFAULT_RUN_DATE
from tallymill.sources.archive import ResponseArchive
from tallymill.sources.warehouse import Inputs, Outputs
from tallymill.streaming import marketing, marketplace, sinks


def stream_lead_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily total, junk and duplicate lead counts per channel."""
    leads_df = Inputs(spark, input_dir).stream("crm_leads", files_per_batch)
    counts_df = count_leads(
        attribute_leads(leads_df, DAILY_RULES), day_of
    ).withColumnRenamed("period", "date")
    return sinks.overwrite_from_stream(
        counts_df, Outputs(spark, output_dir), "daily_lead_counts"
    )


def stream_ad_spend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily traffic and cost per ad feed, deduplicating redelivered rows."""
    totals_df = marketing.aggregate_by_feed(
        Inputs(spark, input_dir).stream("ad_reports", files_per_batch)
    )
    return sinks.overwrite_from_stream(
        totals_df, Outputs(spark, output_dir), "daily_ad_spend"
    )


def stream_deal_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each conversion with its channel as soon as both its lead and its deal have arrived.

    Hot deal IDs are detected from the leads available on the first run and salted to spread them across all tasks.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    leads_df, deals_df = (
        inputs.stream(name, files_per_batch) for name in ("crm_leads", "crm_deals")
    )
    hot_deals_table = outputs.table("hot_deals")
    if not hot_deals_table.exists():
        hot_deals_table.replace(marketing.hot_deals(inputs.read("crm_leads")))
    conversions_df = marketing.join_leads_to_deals(
        leads_df, deals_df, *hot_deals_table.read().first()
    )
    path = outputs.path("conversions")
    sinks.run_available_now(
        conversions_df.writeStream.format("parquet").option("path", path),
        outputs,
        "conversions",
    )
    return spark.read.schema(conversions_df.schema).parquet(path)


def stream_counter_increments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Upsert each product's latest sales delta, accounting for late-arriving snapshots."""
    snapshots_df = Inputs(spark, input_dir).stream("product_stats", files_per_batch)
    counters_df = marketplace.select_sales_counters(snapshots_df, excluded_days)
    outputs = Outputs(spark, output_dir)
    return sinks.upsert_from_stream(
        counters_df,
        outputs,
        "latest_increments",
        ["product_id"],
        marketplace.latest_increments,
    )


def stream_current_sku_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the current price and inventory of each SKU."""
    readings_df = get_live_readings(
        Inputs(spark, input_dir).stream("sku_stats", files_per_batch)
    )
    prices_df = marketplace.get_current_prices(readings_df)
    return sinks.upsert_from_stream(
        prices_df, Outputs(spark, output_dir), "current_sku_prices", SKU_KEY
    )


def stream_first_reviews(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    archive_dir: str | None = None,
) -> DataFrame:
    """Upsert the first review of each product that was in waiting status when the stream first started.

    Streams the JSON files that the crawler writes to ``archive_dir``. If it is omitted, the recorded
    responses are appended to an archive in the output folder, which is used as the source instead.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    if archive_dir is None:
        archive = raw_archive(outputs)
        archive.append(inputs.read("review_responses"))
    else:
        archive = ResponseArchive(spark, archive_dir)
    waiting_products_df = (
        inputs.read("products").filter(is_waiting()).select("product_id")
    )
    waiting_products_df = outputs.table("waiting_products").replace(
        waiting_products_df, label="at-start"
    )

    last_pages_df = archive.stream(files_per_batch).filter(
        F.col("page_num").isNotNull()
    )
    # Aggregate first so that products with many reviews don't skew the join.
    reviews_df = first_reviews(explode_reviews(last_pages_df)).join(
        waiting_products_df, "product_id"
    )
    return sinks.upsert_from_stream(
        as_review_table(reviews_df, run_date),
        outputs,
        "waiting_first_reviews",
        ["product_id"],
    )
