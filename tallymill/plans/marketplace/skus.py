"""SKU readings: edition filters, deduplication, corrections and SKU-level prices.

The table has no primary key and can be heavily skewed towards one product, so window functions run
only after the readings have been aggregated or their hot keys have been split off.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.dedupe import max_row_per_key
from tallymill.operators.mutations import upsert
from tallymill.operators.skew import KeySubset, apply_with_skew_split

SKU_KEY = ["product_id", "sku_id"]
SKU_DAY_KEY = [*SKU_KEY, "extraction_date"]
PRODUCT_DAY_KEY = ["product_id", "extraction_date"]
PAID_PRICE = "adjusted_discounted_price"

READING_COLUMNS = [
    "price",
    "discounted_price",
    "promotion_price",
    PAID_PRICE,
    "inventory",
    "created_at",
]
# Deduplication keeps the reading that sorts highest by these columns for each SKU and day.
_DEDUPE_ORDER = [
    "created_at",
    "discounted_price",
    "price",
    "promotion_price",
    PAID_PRICE,
    "inventory",
]


def get_live_readings(sku_stats: DataFrame) -> DataFrame:
    """Return the production rows of the SKU table. Supports streaming DataFrames."""
    return sku_stats.filter(F.col("edition") == "live").drop("edition")


def get_corrected_readings(sku_stats: DataFrame) -> DataFrame:
    """Return the corrected rows delivered for backfills."""
    return sku_stats.filter(F.col("edition") == "fixed").drop("edition")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate to one row per SKU and day, with the original row count in the ``readings`` column."""
    deduped = max_row_per_key(readings, SKU_DAY_KEY, _DEDUPE_ORDER, count_as="readings")
    return deduped.select(*SKU_DAY_KEY, *READING_COLUMNS, "readings")


def merge_corrections(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections by SKU and day, updating only the promotion and paid prices of matched rows.

    The ``action`` column marks each row as ``kept`` (unchanged), ``updated`` or ``inserted``.
    """
    return upsert(target, corrections, SKU_DAY_KEY, ["promotion_price", PAID_PRICE])


def cheapest_skus(readings: DataFrame) -> DataFrame:
    """Return the SKUs with the lowest paid price per product and day, including ties."""
    prices = _select_paid_prices(readings)

    def find_cheapest(subset: KeySubset) -> DataFrame:
        cheapest = subset.with_totals(prices, {"lowest": F.min("price")}).filter(
            F.col("price") == F.col("lowest")
        )
        tied_skus = cheapest.select(*PRODUCT_DAY_KEY, "sku_id", "price").distinct()
        return subset.with_totals(tied_skus, {"tied_skus": F.count("*")})

    return apply_with_skew_split(prices, PRODUCT_DAY_KEY, find_cheapest)


def price_spells(readings: DataFrame) -> DataFrame:
    """Collapse a SKU's consecutive observed days with the same lowest paid price into validity intervals."""
    sku_window = Window.partitionBy(SKU_KEY).orderBy("extraction_date")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_prices = (
        _select_paid_prices(readings)
        .groupBy(SKU_DAY_KEY)
        .agg(F.min("price").alias("price"))
    )
    # Keep only the last day of each interval; its start is derived from the previous interval.
    interval_ends = daily_prices.withColumns(
        {
            "day_number": F.row_number().over(sku_window),
            "first_day": F.first("extraction_date").over(unbounded_window),
            "valid_to": F.lead("extraction_date").over(sku_window),
            "next_price": F.lead("price").over(sku_window),
        }
    ).filter(~F.col("price").eqNullSafe(F.col("next_price")))
    return interval_ends.select(
        *SKU_KEY,
        F.coalesce(F.lag("valid_to").over(sku_window), "first_day").alias("valid_from"),
        "valid_to",
        F.col("extraction_date").alias("last_seen"),
        "price",
        (F.col("day_number") - F.lag("day_number", 1, 0).over(sku_window))
        .cast("bigint")
        .alias("days_seen"),
    )


def _select_paid_prices(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col(PAID_PRICE).isNotNull()).select(
        *SKU_DAY_KEY, F.col(PAID_PRICE).alias("price")
    )
