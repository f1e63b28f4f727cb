"""Product snapshots: deriving increments from cumulative counters, and the state of each listing.

A product has one snapshot per crawl day, so window partition sizes are bounded by the number of days.
"""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import null_to_zero
from tallymill.functions.text import first_matching_label
from tallymill.operators.mutations import fill_from
from tallymill.operators.ranking import page
from tallymill.operators.series import previous_value
from tallymill.plans.marketplace.skus import PRODUCT_DAY_KEY

Direction = Literal["backward", "forward"]

# Crawl days whose counters are known to be wrong.
BROKEN_CRAWL_DAYS = (date(2022, 5, 1),)

# The coupon subcategory, and the ``adjust_sales_rule_id`` reason codes for setting sales to 0.
COUPON = "Coupon"
NO_RULE = 0
COUPON_RULE = 4
NEW_PRODUCT_RULE = 10

COUNTERS = {
    "sales": "total_sales",
    "reviews": "total_reviews_review_api",
    "favorites": "favorites",
}
INCREMENT_COLUMNS = [
    "increment_sale",
    "increment_reviews",
    "increment_favorites",
    "adjust_sales_rule_id",
]


def exclude_days(snapshots: DataFrame, days: Collection[date]) -> DataFrame:
    return snapshots.filter(~F.col("extraction_date").isin(list(days)))


def latest_day(snapshots: DataFrame) -> Column:
    """Return the latest crawl day in the table as a scalar subquery."""
    return snapshots.agg(F.max("extraction_date")).scalar()


def snapshot_increments(
    snapshots: DataFrame,
    products: DataFrame,
    direction: Direction = "backward",
    excluded_days: Collection[date] = BROKEN_CRAWL_DAYS,
    known_day: date | None = None,
) -> DataFrame:
    """Compute increments for products whose ``increment_sale`` is null on the latest crawl day.

    Increments are the differences between a product's two latest non-excluded snapshots. ``forward``
    assigns newer minus older to the newer one; ``backward`` assigns older minus newer to the older one.
    A product with a single snapshot gets 0 sales, or its full cumulative sales if its subcategory is
    null. A coupon gets 0 sales whenever the increment is assigned to its latest snapshot.

    ``known_day`` is a day known to have snapshots. It only avoids scanning earlier days for the latest one.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    recent = (
        snapshots
        if known_day is None
        else snapshots.filter(F.col("extraction_date") >= known_day)
    )
    pending = recent.filter(
        (F.col("extraction_date") == latest_day(recent))
        & F.col("increment_sale").isNull()
    )
    candidates = products.select("product_id", "subcategory").join(
        pending, "product_id", "left_semi"
    )

    recency_window = Window.partitionBy("product_id").orderBy(F.desc("extraction_date"))
    snapshot_struct = F.struct(
        "extraction_date",
        *(F.col(column).alias(name) for name, column in COUNTERS.items()),
    )
    snapshot_pairs = (
        exclude_days(snapshots, excluded_days)
        .join(candidates, "product_id")
        .withColumn("newer", snapshot_struct)
        .withColumns(
            {
                "older": F.lead("newer").over(recency_window),
                "age": F.row_number().over(recency_window),
            }
        )
        .filter(F.col("age") == 1)
    )

    newer = F.col("newer")
    older = F.col("older")
    subcategory = F.col("subcategory")
    is_new = older.isNull()
    targets_newer = is_new | F.lit(direction == "forward")
    target = F.when(targets_newer, newer).otherwise(older)
    baseline = F.when(targets_newer, older).otherwise(newer)
    rule = (
        F.when(targets_newer & (subcategory == COUPON), COUPON_RULE)
        .when(is_new & subcategory.isNotNull(), NEW_PRODUCT_RULE)
        .otherwise(NO_RULE)
    )
    return snapshot_pairs.select(
        "product_id",
        target["extraction_date"].alias("extraction_date"),
        F.when(rule == NO_RULE, target["sales"] - null_to_zero(baseline["sales"]))
        .otherwise(0)
        .alias("increment_sale"),
        null_to_zero(target["reviews"] - baseline["reviews"]).alias(
            "increment_reviews"
        ),
        null_to_zero(target["favorites"] - baseline["favorites"]).alias(
            "increment_favorites"
        ),
        rule.cast("bigint").alias("adjust_sales_rule_id"),
    )


def apply_increments(
    target: DataFrame, increments: DataFrame, run_date: date
) -> DataFrame:
    """Apply increments to target rows with a null ``increment_sale`` and set their ``update_date`` to the run date."""
    updates = increments.withColumn("update_date", F.lit(run_date))
    return fill_from(
        target,
        updates,
        PRODUCT_DAY_KEY,
        [*INCREMENT_COLUMNS, "update_date"],
        guard="increment_sale",
    )


def counter_deltas(
    snapshots: DataFrame, excluded_days: Collection[date] = BROKEN_CRAWL_DAYS
) -> DataFrame:
    """Compute the change in each counter between a product's consecutive non-excluded snapshots."""

    def get_previous(column: str) -> Column:
        return previous_value(column, ["product_id"], "extraction_date")

    return exclude_days(snapshots, excluded_days).select(
        *PRODUCT_DAY_KEY,
        get_previous("extraction_date").alias("previous_date"),
        *(
            (F.col(column) - get_previous(column)).alias(f"{name}_delta")
            for name, column in COUNTERS.items()
        ),
    )


def current_listings(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest snapshot and its state: ``new``, ``continuing`` or ``delisted``."""
    listings = snapshots.groupBy("product_id").agg(
        F.min("extraction_date").alias("first_seen"),
        F.max("extraction_date").alias("last_seen"),
        F.count("*").alias("snapshots"),
        *(
            F.max_by(column, "extraction_date").alias(column)
            for column in ("total_sales", "avg_price")
        ),
    )
    state_conditions = {
        "delisted": F.col("last_seen") < latest_day(snapshots),
        "new": F.col("snapshots") == 1,
    }
    return listings.withColumn(
        "state", first_matching_label(state_conditions, default="continuing")
    )


def best_sellers_page(
    snapshots: DataFrame, products: DataFrame, page_number: int, page_size: int
) -> DataFrame:
    """Return one page of products ranked by all-time units sold, with nulls last and ties broken by product ID."""
    sales = snapshots.groupBy("product_id").agg(F.sum("increment_sale").alias("units"))
    page_df = page(
        sales,
        [F.col("units").isNull(), -F.col("units"), F.col("product_id")],
        page_number,
        page_size,
    )
    # An outer join cannot broadcast its preserved side, so first semi-join the names down to this page's products.
    names = products.select("product_id", "product_name").join(
        page_df, "product_id", "left_semi"
    )
    return (
        page_df.join(names, "product_id", "left")
        .select("position", "product_id", "product_name", "units")
        .orderBy("position")
    )
