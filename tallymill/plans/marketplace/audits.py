"""Data quality checks on the crawl data and the brand list, to run before relying on the rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero
from tallymill.functions.text import first_matching_label
from tallymill.plans.marketplace.catalog import YES, coverage, with_store_id
from tallymill.plans.marketplace.skus import PRODUCT_DAY_KEY


def snapshot_quality(
    snapshots: DataFrame, products: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count snapshots per crawl day with nulls, missing product or SKU records, or a decreasing sales counter."""
    preceding_window = (
        Window.partitionBy("product_id")
        .orderBy("extraction_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_products = products.select("product_id", F.lit(True).alias("is_known"))
    reading_keys = (
        readings.select(PRODUCT_DAY_KEY).distinct().withColumn("has_skus", F.lit(True))
    )
    return (
        snapshots.withColumn(
            "sales_before",
            F.last("total_sales", ignorenulls=True).over(preceding_window),
        )
        .join(known_products, "product_id", "left")
        .join(reading_keys, PRODUCT_DAY_KEY, "left")
        .groupBy("extraction_date")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(F.col("total_sales").isNull()).alias("null_totals"),
            F.count_if(F.col("increment_sale").isNull()).alias("unfilled"),
            F.count_if(F.col("is_known").isNull()).alias("unknown_products"),
            F.count_if(F.col("has_skus").isNull()).alias("without_skus"),
            F.count_if(F.col("total_sales") < F.col("sales_before")).alias(
                "falling_totals"
            ),
        )
    )


def store_mapping_audit(
    snapshots: DataFrame, products: DataFrame, stores: DataFrame, brands: DataFrame
) -> DataFrame:
    """Report each store's units sold and whether the revenue ranking counts the store exactly once."""
    mapping_stats = (
        coverage(brands)
        .groupBy("store_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("brand_id").alias("brand_count"),
            F.bool_or(F.col("include_flag").eqNullSafe(YES)).alias("included"),
        )
    )
    product_sales = snapshots.groupBy("product_id").agg(
        F.sum("increment_sale").alias("units")
    )
    store_sales = (
        with_store_id(product_sales, products)
        .groupBy("store_id")
        .agg(F.sum("units").alias("units"))
    )
    state_conditions = {
        "unmapped": F.col("entries").isNull(),
        "shared": F.col("brand_count") > 1,
        "excluded": ~F.col("included"),
        "repeated": F.col("entries") > 1,
    }
    return (
        stores.join(mapping_stats, "store_id", "left")
        .join(store_sales, "store_id", "left")
        .select(
            "store_id",
            null_to_zero("entries").alias("entries"),
            null_to_zero("brand_count").alias("brand_count"),
            first_matching_label(state_conditions, default="clean").alias("state"),
            null_to_zero("units").alias("units"),
        )
    )
