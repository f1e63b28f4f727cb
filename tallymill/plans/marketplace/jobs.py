"""Entry points for the marketplace jobs.

Jobs read ``sku_stats``, ``product_stats``, ``products``, ``stores`` and ``brands``. Jobs that modify
a table write to a copy under ``output_dir``, and subsequent runs continue from that copy.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.plans.marketplace import (
    assortment,
    audience,
    audience_model,
    audits,
    catalog,
    categories,
    deliveries,
    maintenance,
    prices,
    refresh,
    revenue,
    skus,
    snapshots,
    units,
)
from tallymill.plans.marketplace.maintenance import FAULTY_PRICE_DAYS
from tallymill.plans.marketplace.snapshots import BROKEN_CRAWL_DAYS, Direction
from tallymill.settings import DEFAULT_RUN_DATE
from tallymill.sources.warehouse import Inputs, Outputs


def marketplace_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: DateRange = FAULTY_PRICE_DAYS,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Run all marketplace updates and publish the four summaries, resuming an interrupted run for the same date."""
    return refresh.refresh(
        Inputs(spark, input_dir),
        Outputs(spark, output_dir),
        run_date,
        days,
        excluded_days,
    )


def marketplace_daily_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    days: DateRange = FAULTY_PRICE_DAYS,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Ingest one crawl delivery, update the category summary and return its changed rows.

    ``input_dir`` contains only the delivery's SKU readings and snapshots, plus the full catalogue.
    """
    tables = Inputs(spark, input_dir).read_all(*refresh.INPUT_TABLES)
    return deliveries.ingest_delivery(
        Outputs(spark, output_dir), *tables, run_date, days, excluded_days
    )


def replace_sku_range(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: DateRange = FAULTY_PRICE_DAYS,
) -> DataFrame:
    """Replace a date range of the SKU table with the corrected readings, retaining the previous version."""
    sku_stats = Inputs(spark, input_dir).read("sku_stats")
    outputs = Outputs(spark, output_dir)
    if not outputs.table(maintenance.READINGS_TABLE).exists():
        maintenance.replace_readings(outputs, sku_stats, None)
    return maintenance.replace_readings(outputs, sku_stats, days)


def price_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: DateRange = FAULTY_PRICE_DAYS,
) -> DataFrame:
    """Replace a date range of SKU readings with corrected ones and refresh the stored product prices.

    The replaced rows remain in the input and in earlier versions of the output tables.
    """
    sku_stats, product_stats = Inputs(spark, input_dir).read_all(
        "sku_stats", "product_stats"
    )
    _, updated_snapshots = maintenance.backfill_prices(
        Outputs(spark, output_dir), sku_stats, product_stats, days
    )
    return updated_snapshots.select(*skus.PRODUCT_DAY_KEY, *prices.STORED_PRICES)


def upsert_sku_corrections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected promotion prices into a table with one reading per SKU and day, without deleting rows."""
    sku_stats = Inputs(spark, input_dir).read("sku_stats")
    table = Outputs(spark, output_dir).table("corrected_skus")
    live_readings = skus.dedupe_readings(skus.get_live_readings(sku_stats)).drop(
        "readings"
    )
    corrections = skus.dedupe_readings(skus.get_corrected_readings(sku_stats)).drop(
        "readings"
    )
    return table.replace(skus.merge_corrections(live_readings, corrections))


def apply_increments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
    direction: Direction = "backward",
) -> DataFrame:
    """Fill missing sales, review and favourite increments from the cumulative counters."""
    product_stats, products = Inputs(spark, input_dir).read_all(
        "product_stats", "products"
    )
    outputs = Outputs(spark, output_dir)
    product_stats = maintenance.insert_new_snapshots(outputs, product_stats)
    increments = snapshots.snapshot_increments(
        product_stats, products, direction, excluded_days
    )
    updated_snapshots = maintenance.write_increments(
        outputs, product_stats, increments, run_date
    )
    return updated_snapshots.select(
        *skus.PRODUCT_DAY_KEY, *snapshots.INCREMENT_COLUMNS, "update_date"
    )


def forward_increments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Fill each product's latest snapshot with its increments since the previous snapshot."""
    return apply_increments(
        spark,
        input_dir,
        output_dir,
        run_date=run_date,
        excluded_days=excluded_days,
        direction="forward",
    )


def snapshot_increments(
    spark: SparkSession,
    input_dir: str,
    *,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
    direction: Direction = "backward",
) -> DataFrame:
    """Preview the candidate increments for ``apply_increments`` without writing them."""
    product_stats, products = Inputs(spark, input_dir).read_all(
        "product_stats", "products"
    )
    return snapshots.snapshot_increments(
        product_stats, products, direction, excluded_days
    )


def tag_gender(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish products tagged with their audience, based on keywords in the name and details."""
    tagged = audience.tag_gender(Inputs(spark, input_dir).read("products"))
    return (
        Outputs(spark, output_dir)
        .table("tagged_products")
        .replace(tagged)
        .select("product_id", "gender")
    )


def learned_gender_tags(
    spark: SparkSession, input_dir: str, *, test_from: date = audience_model.TEST_FROM
) -> DataFrame:
    """Predict an audience for every product, as a fallback for products with no keyword match."""
    return audience_model.learned_gender_tags(
        Inputs(spark, input_dir).read("products"), test_from
    )


def category_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly listings, units and revenue per store and category, plus a copy of the table."""
    outputs = Outputs(spark, output_dir)
    summary = categories.category_summary(
        categories.product_months(*_read_category_inputs(spark, input_dir))
    )
    return outputs.table("category_summary_copy").replace(
        outputs.table("category_summary").replace(summary)
    )


def hot_product_rank(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    length: int = categories.LEADERBOARD_SIZE,
    corrected: bool = False,
) -> DataFrame:
    """Publish the top products of each closed month by revenue and by units, overall and per category."""
    *facts, reported_products = _read_category_inputs(spark, input_dir)
    is_closed_month = F.col("extraction_date") < run_date.replace(day=1)
    monthly_sales = categories.product_months(
        *(df.filter(is_closed_month) for df in facts), reported_products
    )
    ranks = categories.hot_product_rank(monthly_sales, run_date, length, corrected)
    return Outputs(spark, output_dir).table("hot_product_rank").replace(ranks)


def revenue_rank(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Publish each brand's monthly and quarterly revenue rank and rank change, at both list and paid prices."""
    ranks = revenue.revenue_rank(*_read_ranking_inputs(spark, input_dir), corrected)
    return Outputs(spark, output_dir).table("revenue_rank").replace(ranks)


def corrected_revenue_rank(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the revenue ranking with nulls last, and month-over-month growth and rank change."""
    ranks = revenue.revenue_rank(
        *_read_ranking_inputs(spark, input_dir), corrected=True
    )
    return Outputs(spark, output_dir).table("corrected_revenue_rank").replace(ranks)


def units_sold_rank(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    corrected: bool = False,
) -> DataFrame:
    """Publish the monthly and quarterly ranks of stores and brands by units sold, with rank change."""
    ranks = units.units_sold_rank(*_read_ranking_inputs(spark, input_dir), corrected)
    return Outputs(spark, output_dir).table("units_sold_rank").replace(ranks)


def monthly_revenue_rank(
    spark: SparkSession, input_dir: str, *, corrected: bool = False
) -> DataFrame:
    """Rank brands by monthly revenue, per store type and overall, with rank change and growth."""
    return revenue.monthly_revenue_rank(
        *_read_ranking_inputs(spark, input_dir), corrected
    )


def monthly_units_rank(
    spark: SparkSession, input_dir: str, *, corrected: bool = False
) -> DataFrame:
    """Rank stores and brand totals by monthly units sold, with rank change."""
    return units.monthly_units_rank(*_read_ranking_inputs(spark, input_dir), corrected)


def store_day_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each store's revenue per crawl day at list and paid prices, with the brands mapped to the store."""
    return revenue.store_day_revenue(*_read_ranking_inputs(spark, input_dir))


def backfill_rank_impact(
    spark: SparkSession, input_dir: str, *, days: DateRange = FAULTY_PRICE_DAYS
) -> DataFrame:
    """Preview the impact of ``price_backfill`` on each brand's monthly discounted revenue and rank."""
    product_stats, *dimensions = _read_ranking_inputs(spark, input_dir)
    corrections = skus.get_corrected_readings(
        Inputs(spark, input_dir).read("sku_stats")
    )
    corrected_prices = prices.product_prices(
        corrections.filter(days.covers("extraction_date"))
    )
    with_original_price = product_stats.withColumn(
        "stored_price", F.col(prices.WEIGHTED_PRICE)
    )
    repriced = prices.refresh_prices(with_original_price, corrected_prices, days)
    return revenue.repricing_impact(repriced, "stored_price", *dimensions)


def product_day_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the daily sales of reported products, valued at their weighted SKU price."""
    return categories.product_day_revenue(*_read_category_inputs(spark, input_dir))


def brand_category_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each brand's share of monthly category revenue, and its share in the previous month."""
    return categories.brand_category_share(
        categories.product_months(*_read_category_inputs(spark, input_dir))
    )


def gender_sales_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate quarterly listings, units and revenue by category and audience, with subtotals."""
    return categories.gender_sales_mix(
        *Inputs(spark, input_dir).read_all("product_stats", "products")
    )


def best_sellers_page(
    spark: SparkSession, input_dir: str, *, page: int = 2, size: int = 50
) -> DataFrame:
    """Return one page of the all-time best sellers."""
    return snapshots.best_sellers_page(
        *Inputs(spark, input_dir).read_all("product_stats", "products"), page, size
    )


def counter_deltas(
    spark: SparkSession,
    input_dir: str,
    *,
    excluded_days: Sequence[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Rebuild the full history of sales, review and favourite deltas from the cumulative counters."""
    return snapshots.counter_deltas(
        Inputs(spark, input_dir).read("product_stats"), excluded_days
    )


def current_listings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's latest snapshot and its listing status: new, continuing or delisted."""
    return snapshots.current_listings(Inputs(spark, input_dir).read("product_stats"))


def product_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean and weighted prices per product and crawl day from the live SKU readings."""
    return prices.product_prices(_read_live_readings(spark, input_dir))


def dedupe_sku_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate readings by SKU and crawl day, and count the readings for each key."""
    return skus.dedupe_readings(_read_live_readings(spark, input_dir))


def cheapest_skus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the SKUs with the lowest paid price per product and crawl day, including ties."""
    return skus.cheapest_skus(_read_live_readings(spark, input_dir))


def sku_price_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each SKU's price history as intervals of constant paid price."""
    return skus.price_spells(_read_live_readings(spark, input_dir))


def discount_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure discount coverage, discount depth and stockouts per category and crawl day."""
    return assortment.discount_depth(
        _read_live_readings(spark, input_dir), Inputs(spark, input_dir).read("products")
    )


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of paid prices per category and month."""
    return assortment.price_quantiles(
        _read_live_readings(spark, input_dir), Inputs(spark, input_dir).read("products")
    )


def approx_category_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish listing sketches per category and month, and estimate distinct product and SKU counts from them."""
    sketches = assortment.build_listing_sketches(
        _read_live_readings(spark, input_dir), Inputs(spark, input_dir).read("products")
    )
    return assortment.estimate_listings(
        Outputs(spark, output_dir).table("listing_sketches").replace(sketches)
    )


def linked_listing_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of relisted and bundled products linked by shared SKUs."""
    return assortment.linked_listing_groups(_read_live_readings(spark, input_dir))


def snapshot_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count snapshots per crawl day with nulls, missing product or SKU records, or a decreasing sales counter."""
    product_stats, products = Inputs(spark, input_dir).read_all(
        "product_stats", "products"
    )
    return audits.snapshot_quality(
        product_stats, products, _read_live_readings(spark, input_dir)
    )


def store_mapping_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag stores whose sales are omitted or double-counted in the brand rankings, with the affected units."""
    return audits.store_mapping_audit(*_read_ranking_inputs(spark, input_dir))


def _read_live_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    return skus.get_live_readings(Inputs(spark, input_dir).read("sku_stats"))


def _read_ranking_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return Inputs(spark, input_dir).read_all(
        "product_stats", "products", "stores", "brands"
    )


def _read_category_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    product_stats, *dimensions = _read_ranking_inputs(spark, input_dir)
    return [
        _read_live_readings(spark, input_dir),
        product_stats,
        catalog.get_reported_products(*dimensions),
    ]
