"""Store and brand rankings by units sold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of, quarter_label, quarter_number
from tallymill.functions.text import escape_single_quotes
from tallymill.operators.dedupe import top_n_per_key
from tallymill.operators.ranking import dense_rank
from tallymill.operators.reshape import unpivot
from tallymill.operators.series import previous_or_current_value, lag_period_or_current
from tallymill.plans.marketplace.catalog import coverage, with_store_id

BRAND_TOTAL = "all"
SERIES_KEY = ["store_id", "store_type"]


def monthly_units_rank(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Rank tracked stores by monthly units sold within their store type, and brand totals under type ``all``.

    In the published table, null sales rank first and single quotes in brand names are doubled.
    ``corrected`` ranks nulls last and leaves names unescaped.
    """
    month = month_of("extraction_date").alias("date")
    store_months = (
        with_store_id(
            snapshots.groupBy("product_id", month).agg(
                F.sum("increment_sale").alias("units")
            ),
            products,
        )
        .groupBy("store_id", "date")
        .agg(F.sum("units").alias("units"))
        .join(_get_tracked_stores(stores, brands), "store_id")
    )
    aggregation_levels = {
        "store": {"seller": F.col("store_id"), "seller_type": F.col("store_type")},
        "brand": {
            "seller": F.col("brand_id").cast("string"),
            "seller_type": F.lit(BRAND_TOTAL),
        },
    }
    brand_name = F.min("listed_name")
    monthly_df = (
        unpivot(store_months, "level", aggregation_levels)
        .groupBy(
            F.col("seller").alias("store_id"),
            F.col("seller_type").alias("store_type"),
            "brand_id",
            "date",
        )
        .agg(
            (brand_name if corrected else escape_single_quotes(brand_name)).alias(
                "brand"
            ),
            F.sum("units").alias("monthly_unit_sold"),
        )
    )
    ranked = dense_rank(
        monthly_df,
        ["date", "store_type"],
        "monthly_unit_sold",
        "monthly_rank",
        nulls_first=not corrected,
    )
    return ranked.select(
        *SERIES_KEY,
        "brand_id",
        "brand",
        "date",
        "monthly_unit_sold",
        "monthly_rank",
        (
            previous_or_current_value("monthly_rank", SERIES_KEY, "date")
            - F.col("monthly_rank")
        ).alias("monthly_rank_change"),
        quarter_label("date").alias("quarter"),
    )


def units_sold_rank(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Add quarterly units sold, rank and rank change to each row of ``monthly_units_rank``.

    In the published table, the quarterly rank change compares adjacent months, so it appears only in
    the first month of a quarter; ``corrected`` repeats it for every month. Quarterly units are null
    when the store type is null.
    """
    monthly_df = monthly_units_rank(snapshots, products, stores, brands, corrected)
    units = F.sum("monthly_unit_sold").over(Window.partitionBy(*SERIES_KEY, "quarter"))
    quarterly_df = monthly_df.withColumn(
        "quarterly_unit_sold", F.when(F.col("store_type").isNotNull(), units)
    )
    quarterly_df = quarterly_df.withColumn("quarter_number", quarter_number("date"))
    partition_cols = ["store_type", "quarter"]
    ranked = dense_rank(
        quarterly_df,
        partition_cols,
        "quarterly_unit_sold",
        "quarterly_rank",
        nulls_first=not corrected,
    )
    if corrected:
        prev_rank = lag_period_or_current(
            "quarterly_rank", SERIES_KEY, "quarter_number"
        )
    else:
        prev_rank = previous_or_current_value("quarterly_rank", SERIES_KEY, "date")
    return ranked.withColumn(
        "quarterly_rank_change", prev_rank - F.col("quarterly_rank")
    ).drop("quarter_number")


def _get_tracked_stores(stores: DataFrame, brands: DataFrame) -> DataFrame:
    """Return one row per tracked store, keeping the first coverage entry by ``brand_id``, then ``listed_name``."""
    store_coverage = (
        coverage(brands).filter("tracked").select("store_id", "brand_id", "listed_name")
    )
    store_brands = top_n_per_key(
        store_coverage,
        ["store_id"],
        [F.asc("brand_id"), F.asc_nulls_last("listed_name")],
    )
    return stores.select("store_id", "store_type").join(store_brands, "store_id")
