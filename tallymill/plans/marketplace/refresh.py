"""End-to-end marketplace pipeline, from the price backfill to the published rankings.

Copies of the input tables are written only where they differ, and every subsequent write is tagged
with the run date. A restarted run therefore resumes from the first incomplete write.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.plans.marketplace import categories, maintenance
from tallymill.plans.marketplace.audience import tag_gender
from tallymill.plans.marketplace.catalog import get_reported_products
from tallymill.plans.marketplace.revenue import revenue_rank
from tallymill.plans.marketplace.snapshots import snapshot_increments
from tallymill.plans.marketplace.units import units_sold_rank
from tallymill.session import run_concurrently
from tallymill.sources.warehouse import Inputs, Outputs

INPUT_TABLES = ("sku_stats", "product_stats", "products", "stores", "brands")
# Maps each published table to the column that is summed for its control total.
CONTROL_TOTALS = {
    "category_summary": "revenue",
    "hot_product_rank": "revenue",
    "revenue_rank": "revenue",
    "units_sold_rank": "monthly_unit_sold",
}


def refresh(
    inputs: Inputs,
    outputs: Outputs,
    run_date: date,
    backfill_range: DateRange,
    excluded_days: Collection[date],
) -> DataFrame:
    """Backfill prices, write increments, tag products and publish four summaries; return their control totals."""
    inputs.validate(INPUT_TABLES)
    sku_stats, snapshots, products, stores, brands = inputs.read_all(*INPUT_TABLES)
    run_id = run_date.isoformat()

    def publish(
        table_name: str, transform: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        table = outputs.table(table_name)
        return (
            table.read()
            if table.has(run_id)
            else table.replace(transform(*args), run_id)
        )

    readings, snapshots = maintenance.backfill_prices(
        outputs, sku_stats, snapshots, backfill_range
    )
    increments = snapshot_increments(snapshots, products, "forward", excluded_days)
    snapshots = maintenance.write_increments(
        outputs, snapshots, increments, run_date, f"{run_id}-increments"
    )
    products = publish("tagged_products", tag_gender, products)

    reported_products = get_reported_products(products, stores, brands)
    product_months = publish(
        "product_months",
        categories.product_months,
        readings,
        snapshots,
        reported_products,
    )
    summary, *_ = run_concurrently(
        inputs.spark,
        lambda: publish(
            "category_summary", categories.category_summary, product_months
        ),
        lambda: publish(
            "hot_product_rank", categories.hot_product_rank, product_months, run_date
        ),
        lambda: publish(
            "revenue_rank", revenue_rank, snapshots, products, stores, brands
        ),
        lambda: publish(
            "units_sold_rank", units_sold_rank, snapshots, products, stores, brands
        ),
    )
    outputs.table("category_summary_copy").replace(summary, run_id)
    return reduce(
        DataFrame.unionByName,
        (
            _compute_control_total(name, outputs.table(name).read())
            for name in CONTROL_TOTALS
        ),
    )


def _compute_control_total(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.sum(F.col(CONTROL_TOTALS[table_name]).cast("decimal(38,10)")).alias("total"),
    )
