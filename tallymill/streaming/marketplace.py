"""Derive the current state of each product or SKU from crawled rows that may arrive out of order."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators import sizing
from tallymill.operators.dedupe import max_row_per_key
from tallymill.plans.marketplace.skus import PRODUCT_DAY_KEY, SKU_KEY
from tallymill.plans.marketplace.snapshots import exclude_days

# Value columns of the current prices table. The current reading is the maximum by these columns, in order.
CURRENT_READING_COLUMNS = [
    "extraction_date",
    "created_at",
    "discounted_price",
    "price",
    "inventory",
]


def get_current_prices(readings_df: DataFrame) -> DataFrame:
    return max_row_per_key(readings_df, SKU_KEY, CURRENT_READING_COLUMNS)


def select_sales_counters(
    snapshots_df: DataFrame, excluded_days: Collection[date]
) -> DataFrame:
    """Select non-null product sales counters outside ``excluded_days``. Supports streaming DataFrames."""
    valid_df = exclude_days(snapshots_df, excluded_days).filter(
        F.col("total_sales").isNotNull()
    )
    return valid_df.select(*PRODUCT_DAY_KEY, "total_sales")


def latest_increments(
    counters: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return each product's latest sales counter and its delta from the previous reading.

    ``stored`` is a previous result to update incrementally. For readings on the same day, the later arrival wins.
    """
    extraction_date = F.col("extraction_date")
    total_sales = F.col("total_sales")
    recency_rank = F.col("age")
    readings_df = counters
    sort_columns = [extraction_date.desc()]
    if stored is not None:
        existing_df = _get_source_counters(stored).withColumn("is_new", F.lit(False))
        readings_df = counters.withColumn("is_new", F.lit(True)).unionByName(
            existing_df
        )
        sort_columns = [*sort_columns, "is_new"]

    window = Window.partitionBy("product_id").orderBy(extraction_date.desc())
    # All windows share one sort. An explicit partition count stops Spark from coalescing these narrow rows into a few large sorts.
    return (
        readings_df.repartition(
            sizing.get_shuffle_partitions(readings_df), "product_id"
        )
        .sortWithinPartitions("product_id", *sort_columns)
        .withColumn("age", F.dense_rank().over(window))
        .filter(recency_rank <= 2)
        .withColumn(
            "last_of_day",
            ~recency_rank.eqNullSafe(
                F.lead(recency_rank).over(window.orderBy(*sort_columns))
            ),
        )
        .filter("last_of_day")
        .withColumns(
            {
                "previous_date": F.lead(extraction_date).over(window),
                "previous": F.lead(total_sales).over(window),
            }
        )
        .filter(recency_rank == 1)
        .select(
            *PRODUCT_DAY_KEY,
            total_sales,
            "previous_date",
            (total_sales - F.col("previous")).alias("sales_delta")
        )
    )


def _get_source_counters(increments_df: DataFrame) -> DataFrame:
    """Reconstruct the one or two readings behind each increment. Older readings cannot affect future results."""
    latest_reading = F.struct("extraction_date", "total_sales")
    previous_reading = F.struct(
        F.col("previous_date").alias("extraction_date"),
        (F.col("total_sales") - F.col("sales_delta")).alias("total_sales"),
    )
    return increments_df.select(
        "product_id", F.inline(F.array(latest_reading, previous_reading))
    ).dropna(subset="total_sales")
