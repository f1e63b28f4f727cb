"""Brand rankings by revenue, at list prices (``Original``) and at paid prices (``Discount``)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.dates import month_of, quarter_label, quarter_number
from tallymill.functions.numeric import MONEY_TOTAL, ratio, rounded_ratio
from tallymill.operators.mutations import update_where
from tallymill.operators.ranking import dense_rank
from tallymill.operators.reshape import unpivot, with_subtotal
from tallymill.operators.series import previous_or_current_value, lag_period_or_current
from tallymill.plans.marketplace.catalog import YES, coverage, with_store_id
from tallymill.plans.marketplace.prices import WEIGHTED_PRICE

ALL_STORE_TYPES = "all_brand"
# Maps each revenue column to the price column that units sold are multiplied by.
REVENUES = {"revenue_ori": "avg_price", "revenue_dis": WEIGHTED_PRICE}

MONTHLY_COLUMNS = [
    "brand",
    "store_type",
    "brand_id",
    "date",
    "revenue",
    "rank",
    "type",
    "rank_change",
    "revenue_growth",
]
QUARTERLY_MEASURES = [
    "quarterly_revenue",
    "quarterly_rank",
    "quarterly_rank_change",
    "quarterly_revenue_growth",
]


def store_day_revenue(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    revenue_price_cols: Mapping[str, str] = REVENUES,
) -> DataFrame:
    """Aggregate revenue by store and crawl day, repeating the full amount for each matching coverage entry."""
    store_coverage = coverage(brands).select(
        "store_id", "brand_id", "brand_name", "include_flag", "channel_type"
    )
    return (
        with_store_id(snapshots, products)
        .groupBy("store_id", "extraction_date")
        .agg(
            *(
                F.sum(F.col(price) * F.col("increment_sale")).alias(name)
                for name, price in revenue_price_cols.items()
            )
        )
        .join(stores, "store_id", "left_semi")
        .join(store_coverage, "store_id", "left")
    )


def monthly_revenue_rank(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Rank included brands by monthly revenue, within and across store types, for both price bases.

    Growth is rounded to two decimals in ``Original`` rows and revenue in ``Discount`` rows; ranks
    use unrounded values. ``corrected`` fixes three quirks of the published table: null revenue ranks
    first, both price bases compute their rank change from the previous ``Original`` rank, and
    growth is divided by the current month's revenue instead of the previous month's.
    """
    monthly_df = with_subtotal(
        _get_included_brand_days(
            store_day_revenue(snapshots, products, stores, brands)
        ),
        ["brand_id", "brand", "date"],
        "store_type",
        ALL_STORE_TYPES,
        {name: F.sum(name) for name in REVENUES},
    )
    for name in REVENUES:
        monthly_df = dense_rank(
            monthly_df,
            ["date", "store_type"],
            name,
            f"{name}_rank",
            nulls_first=not corrected,
        )
    lag_cols = [*REVENUES, *(f"{name}_rank" for name in REVENUES)]
    monthly_df = monthly_df.withColumns(
        {
            f"previous_{name}": previous_or_current_value(
                name, ["brand_id", "store_type"], "date"
            )
            for name in lag_cols
        }
    )

    def build_measures(
        name: str, round_revenue: bool, round_growth: bool
    ) -> dict[str, Column]:
        revenue = F.col(name)
        prev_revenue = F.col(f"previous_{name}")
        prev_rank = F.col(f"previous_{name if corrected else 'revenue_ori'}_rank")
        base = prev_revenue if corrected else revenue
        growth = (
            rounded_ratio(revenue - prev_revenue, base, 2)
            if round_growth
            else ratio(revenue - prev_revenue, base)
        )
        return {
            "revenue": _round_to_cents(revenue) if round_revenue else revenue,
            "rank": F.col(f"{name}_rank"),
            "rank_change": prev_rank - F.col(f"{name}_rank"),
            "revenue_growth": growth.cast("double"),
        }

    measures_by_basis = {
        "Original": build_measures(
            "revenue_ori", round_revenue=False, round_growth=True
        ),
        "Discount": build_measures(
            "revenue_dis", round_revenue=True, round_growth=False
        ),
    }
    return unpivot(monthly_df, "type", measures_by_basis).select(MONTHLY_COLUMNS)


def revenue_rank(
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    corrected: bool = False,
) -> DataFrame:
    """Add quarterly revenue, rank, rank change and growth to each row of ``monthly_revenue_rank``.

    Duplicate values do not affect a dense rank, so the quarterly columns are computed directly on
    the monthly rows without a join. Rows with a null brand name or store type are included in the
    ranking, but their quarterly measures are set to null.
    """
    series_key = ["brand_id", "store_type", "type"]
    quarterly_df = (
        monthly_revenue_rank(snapshots, products, stores, brands, corrected)
        .withColumn("quarter_number", quarter_number("date"))
        .withColumn(
            "quarterly_revenue",
            F.sum("revenue").over(Window.partitionBy(*series_key, "quarter_number")),
        )
    )
    partition_cols = ["store_type", "type", "quarter_number"]
    ranked = dense_rank(
        quarterly_df,
        partition_cols,
        "quarterly_revenue",
        "quarterly_rank",
        nulls_first=not corrected,
    )
    prev_revenue = lag_period_or_current(
        "quarterly_revenue", series_key, "quarter_number"
    )
    prev_rank = lag_period_or_current("quarterly_rank", series_key, "quarter_number")
    with_changes = ranked.withColumns(
        {
            "quarterly_rank_change": prev_rank - F.col("quarterly_rank"),
            "quarterly_revenue_growth": ratio(
                F.col("quarterly_revenue") - prev_revenue, prev_revenue
            ),
        }
    )
    has_null_dimension = F.col("brand").isNull() | F.col("store_type").isNull()
    return update_where(
        with_changes, has_null_dimension, dict.fromkeys(QUARTERLY_MEASURES, F.lit(None))
    ).select(
        *MONTHLY_COLUMNS, *QUARTERLY_MEASURES, quarter_label("date").alias("quarter")
    )


def repricing_impact(
    repriced: DataFrame,
    old_price_col: str,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
) -> DataFrame:
    """Compare each brand's monthly ``Discount`` revenue and overall rank before and after repricing.

    ``repriced`` contains snapshots with their new prices and their old weighted price in
    ``old_price_col``, so both revenues are computed in a single pass.
    """
    revenue_price_cols = {"before": old_price_col, "after": WEIGHTED_PRICE}
    monthly_df = (
        _get_included_brand_days(
            store_day_revenue(repriced, products, stores, brands, revenue_price_cols)
        )
        .groupBy("brand_id", "date")
        .agg(*(F.sum(name).alias(name) for name in revenue_price_cols))
    )
    for name in revenue_price_cols:
        monthly_df = dense_rank(monthly_df, ["date"], name, f"rank_{name}")
    comparison_df = monthly_df.select(
        "brand_id",
        "date",
        *(
            _round_to_cents(F.col(name)).alias(f"revenue_{name}")
            for name in revenue_price_cols
        ),
        *(f"rank_{name}" for name in revenue_price_cols),
    )
    same_revenue = F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
    return comparison_df.withColumn(
        "changed", ~same_revenue | (F.col("rank_before") != F.col("rank_after"))
    )


def _get_included_brand_days(daily_revenue: DataFrame) -> DataFrame:
    """Filter daily revenue to included brands and add the month. The store type comes from the coverage entry."""
    return (
        daily_revenue.filter(F.col("include_flag") == YES)
        .withColumn("date", month_of("extraction_date"))
        .withColumnsRenamed({"brand_name": "brand", "channel_type": "store_type"})
    )


def _round_to_cents(revenue: Column) -> Column:
    return F.round(revenue, 2).cast(MONEY_TOTAL)
