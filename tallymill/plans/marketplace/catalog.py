"""Mappings between products, stores and brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import join_skewed

# Codes used in the brand list for the crawled marketplace, a true flag and an included channel.
PLATFORM = "Tmall"
YES = "Y"
INCLUDE = "Include"


def coverage(brands: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Explode brand coverage into one row per brand-to-store mapping on ``platform``, keeping duplicates."""
    entries = brands.withColumn("entry", F.explode("coverage")).filter(
        F.col("entry.platform") == platform
    )
    return entries.select(
        F.col("entry.store_uid").alias("store_id"),
        "brand_id",
        "brand_name",
        "include_flag",
        "entry.channel_type",
        F.col("entry.brand_name").alias("listed_name"),
        ((F.col("entry.crawled") == YES) & (F.col("entry.decision") == INCLUDE)).alias(
            "tracked"
        ),
    )


def get_reported_products(
    products: DataFrame, stores: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return categorised products whose store belongs to an included brand, with store and brand columns."""
    included_brands = brands.filter(F.col("include_flag") == YES).select(
        "brand_id", "brand_name"
    )
    store_products = join_skewed(
        products.filter(F.col("category").isNotNull()), stores, ["store_id"]
    )
    return join_skewed(store_products, included_brands, ["brand_id"]).select(
        "product_id",
        "store_id",
        "store_type",
        "brand_id",
        "category",
        F.col("subcategory").alias("sub_category"),
        "brand_name",
        F.col("brand").alias("store_brand"),
    )


def with_store_id(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``store_id`` to snapshots, dropping unknown products. One snapshot per product per day means no join skew."""
    return snapshots.join(products.select("product_id", "store_id"), "product_id")
