"""Sales by category and product, valued at the weighted SKU price."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of, quarter_label
from tallymill.functions.numeric import ratio, times_units
from tallymill.functions.text import escape_single_quotes
from tallymill.operators import sizing
from tallymill.operators.ranking import prefilter_top_ranks, top_ranks
from tallymill.operators.reshape import unpivot
from tallymill.operators.series import previous_value
from tallymill.operators.skew import with_group_totals
from tallymill.plans.marketplace.audience import tag_gender
from tallymill.plans.marketplace.prices import WEIGHTED_PRICE, weighted_price
from tallymill.plans.marketplace.skus import PRODUCT_DAY_KEY

ALL_CATEGORIES = "all"
LEADERBOARD_SIZE = 50


def product_day_revenue(
    readings: DataFrame, snapshots: DataFrame, reported_products: DataFrame
) -> DataFrame:
    """Compute units and exact revenue for each reported product snapshot that has SKU readings."""
    return (
        _compute_daily_revenue(readings, snapshots)
        .join(reported_products, "product_id")
        .select(
            *PRODUCT_DAY_KEY,
            "store_id",
            "store_type",
            "brand_id",
            "category",
            "sub_category",
            "weighted_price",
            "units",
            "revenue",
        )
    )


def product_months(
    readings: DataFrame, snapshots: DataFrame, reported_products: DataFrame
) -> DataFrame:
    """Aggregate ``product_day_revenue`` by product and month (``date``) as the base for the monthly tables.

    The wide catalogue columns are joined after the aggregation. Each product has one row per crawl day,
    so there is no skew, and a single shuffle on ``product_id`` serves both the aggregation and the join.
    """
    return (
        _compute_daily_revenue(readings, snapshots)
        .repartition("product_id")
        .groupBy("product_id", month_of("extraction_date").alias("date"))
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .join(reported_products, "product_id")
    )


def category_summary(months: DataFrame) -> DataFrame:
    """Aggregate ``product_months`` into listings, units and revenue per store, category, subcategory and month."""
    leading_keys = ["brand_id", "category", "sub_category", "date"]
    trailing_keys = ["store_id", "store_type"]
    totals = months.groupBy(
        F.col("brand_name").alias("brand"), *leading_keys, *trailing_keys
    ).agg(
        F.count("*").alias("no_of_listings"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        "brand",
        *leading_keys,
        "no_of_listings",
        "units_sold",
        "revenue",
        *trailing_keys,
    )


def hot_product_rank(
    months: DataFrame,
    run_date: date,
    length: int = LEADERBOARD_SIZE,
    corrected: bool = False,
) -> DataFrame:
    """Rank the top products of each closed month by revenue and by units, overall and per category.

    By default, nulls rank first and single quotes in brand names are doubled, matching the published output.
    With ``corrected``, nulls rank last and brand names are not escaped.
    """
    nulls_first = not corrected
    closed_months = months.filter(F.col("date") < run_date.replace(day=1))
    scopes = {
        "overall": {"board": F.lit(ALL_CATEGORIES)},
        "category": {"board": F.col("category")},
    }
    measures = {
        name: {"measure": F.col(name).cast("decimal(38,10)")}
        for name in ("revenue", "units")
    }
    candidates = prefilter_top_ranks(
        unpivot(closed_months, "type", measures),
        ["date", "category", "type"],
        "measure",
        length,
        nulls_first=nulls_first,
    )
    entries = unpivot(candidates, "scope", scopes)
    return top_ranks(
        entries,
        ["date", "scope", "board", "type"],
        "measure",
        length,
        nulls_first=nulls_first,
    ).select(
        "product_id",
        (
            F.col("store_brand") if corrected else escape_single_quotes("store_brand")
        ).alias("brand"),
        "brand_id",
        "date",
        "revenue",
        "units",
        "rank",
        F.col("board").alias("category"),
        "type",
    )


def brand_category_share(months: DataFrame) -> DataFrame:
    """Compute each brand's share of monthly category revenue, and its share in the previous calendar month."""
    brand_revenue = sizing.materialize_if_large(
        months.filter(F.col("revenue").isNotNull())
        .groupBy("category", F.col("date").alias("month"), "brand_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    with_totals = with_group_totals(
        brand_revenue, ["category", "month"], {"category_revenue": F.sum("revenue")}
    )
    shares = with_totals.withColumn(
        "share", ratio(F.col("revenue"), F.col("category_revenue"))
    )
    partition_keys = ["category", "brand_id"]
    is_consecutive_month = previous_value(
        "month", partition_keys, "month"
    ) == F.add_months("month", -1)
    return shares.withColumn(
        "previous_share",
        F.when(is_consecutive_month, previous_value("share", partition_keys, "month")),
    )


def gender_sales_mix(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quarterly listings, units and revenue at stored prices by category and audience, with subtotals.

    Rows are pre-aggregated by product and quarter, so a row count equals the distinct product
    count, and the detail-level counts can be summed into the subtotals.
    """
    quarterly_sales = snapshots.groupBy(
        "product_id", quarter_label("extraction_date").alias("quarter")
    ).agg(
        F.sum("increment_sale").alias("units"),
        F.sum(F.col(WEIGHTED_PRICE) * F.col("increment_sale")).alias("revenue"),
    )
    group_keys = ["quarter", "category", "gender"]
    detail_totals = (
        quarterly_sales.join(tag_gender(products), "product_id")
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("listings"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    measures = ["listings", "units", "revenue"]
    with_subtotals = detail_totals.groupingSets(
        [group_keys, ["quarter", "category"], ["quarter", "gender"], ["quarter"]],
        *group_keys,
    ).agg(
        F.lit(["detail", "category", "gender", "total"])[F.grouping_id()].alias(
            "level"
        ),
        *(F.sum(name).alias(name) for name in measures),
    )
    return with_subtotals.select("quarter", "level", "category", "gender", *measures)


def _compute_daily_revenue(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    prices = readings.groupBy(PRODUCT_DAY_KEY).agg(
        weighted_price().alias("weighted_price")
    )
    return (
        snapshots.select(*PRODUCT_DAY_KEY, F.col("increment_sale").alias("units"))
        .join(prices, PRODUCT_DAY_KEY)
        .withColumn("revenue", times_units(F.col("weighted_price"), F.col("units")))
    )
