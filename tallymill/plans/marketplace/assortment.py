"""Assortment analytics: category sizes, prices, discounts and linked listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of
from tallymill.functions.numeric import null_to_zero, ratio
from tallymill.operators.components import connected_components
from tallymill.operators.joins import join_null_safe
from tallymill.operators.ranking import exact_median
from tallymill.operators.skew import join_skewed, with_group_totals
from tallymill.plans.marketplace.skus import PAID_PRICE, SKU_KEY
from tallymill.sources.workspace import materialize

# 2**14 registers take about 8 KB per sketch and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The rank error of an approximate quantile is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_COUNT_COLUMNS = {"listings": "product_id", "skus": "sku_id"}


def build_listing_sketches(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of product and SKU IDs per category and month."""
    return (
        _with_category(snapshots, products.filter(F.col("category").isNotNull()))
        .groupBy("category", month_of("extraction_date").alias("month"))
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )


def estimate_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products and SKUs per category and month. Rows with a null ``month`` cover all months."""
    return sketches.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        )
    )


def price_quantiles(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the paid price per category and month. Each is an observed price."""
    quantiles = (
        _with_category(snapshots.filter(F.col(PAID_PRICE).isNotNull()), products)
        .groupBy("category", month_of("extraction_date").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(
                PAID_PRICE, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return quantiles.withColumns(
        {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def discount_depth(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute discounted and sold-out counts and the mean and median discount rate per category and crawl date."""
    keys = ["category", "extraction_date"]
    list_price = F.col("price")
    paid_price = F.col(PAID_PRICE)
    discount_rate = F.when(
        paid_price < list_price, ratio(list_price - paid_price, list_price)
    )
    frequencies = (
        _with_category(
            snapshots.filter((list_price > 0) & paid_price.isNotNull()), products
        )
        .groupBy(*keys, discount_rate.alias("depth"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("inventory") == 0).alias("sold_out"),
        )
    )
    frequencies = materialize(frequencies, "discount-depths")
    discounted_count = F.sum(F.when(F.col("depth").isNotNull(), F.col("readings")))
    totals = frequencies.groupBy(keys).agg(
        F.sum("readings").alias("readings"),
        null_to_zero(discounted_count).alias("discounted"),
        F.sum("sold_out").alias("sold_out"),
        ratio(F.sum(F.col("depth") * F.col("readings")), discounted_count).alias(
            "mean_depth"
        ),
    )
    return join_null_safe(
        totals,
        exact_median(frequencies, keys, "depth", "readings", "median_depth"),
        keys,
        "left",
    )


def linked_listing_groups(snapshots: DataFrame) -> DataFrame:
    """Group products that share a SKU, directly or transitively, into connected components.

    Each product is linked only to the minimum product ID with the same SKU, so the number of edges
    for a widely shared SKU is linear rather than quadratic in its number of products.
    """
    product_skus = materialize(
        snapshots.groupBy(SKU_KEY).agg(F.min("extraction_date").alias("first_seen")),
        "offers",
    )
    edges = with_group_totals(
        product_skus, ["sku_id"], {"anchor": F.min("product_id")}
    ).select("product_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    members = (
        product_skus.groupBy("product_id")
        .agg(F.min("first_seen").alias("first_seen"))
        .join(components, "product_id", "left")
        .withColumn("group_id", F.coalesce("component", "product_id"))
    )
    aggs = {"group_size": F.count("*"), "group_first_seen": F.min("first_seen")}
    return with_group_totals(members, ["group_id"], aggs).select(
        "product_id", "group_id", *aggs
    )


def _with_category(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    return join_skewed(
        snapshots, products.select("product_id", "category"), ["product_id"]
    )
