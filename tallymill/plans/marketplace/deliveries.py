"""Incremental ingestion of a crawl delivery. Cost scales with the delivery size, not the table history.

Every write is labelled with a digest of the delivery's rows, so an interrupted run can resume and
ingesting the same delivery again is idempotent.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange, month_of
from tallymill.functions.fingerprints import (
    make_write_label,
    combine_fingerprints,
    fingerprint,
)
from tallymill.operators.joins import join_null_safe
from tallymill.operators.mutations import replace_range
from tallymill.plans.marketplace import categories, maintenance
from tallymill.plans.marketplace.catalog import get_reported_products
from tallymill.plans.marketplace.maintenance import (
    DAY,
    FAULTY_PRICE_DAYS,
    collect_distinct_days,
)
from tallymill.plans.marketplace.skus import get_corrected_readings, get_live_readings
from tallymill.plans.marketplace.snapshots import BROKEN_CRAWL_DAYS, snapshot_increments
from tallymill.sources.warehouse import Outputs

SUMMARY_KEY = ["store_id", "category", "sub_category", "date"]
_MEASURES = {"listings": "no_of_listings", "units": "units_sold", "revenue": "revenue"}


def ingest_delivery(
    outputs: Outputs,
    sku_stats: DataFrame,
    snapshots: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    brands: DataFrame,
    run_date: date,
    backfill_range: DateRange = FAULTY_PRICE_DAYS,
    excluded_days: Collection[date] = BROKEN_CRAWL_DAYS,
) -> DataFrame:
    """Ingest the delivered rows, apply increments, update the category summary and return its changed rows.

    Only the months affected by the delivery are re-aggregated, using the current catalogue.
    """
    # A single scan of each delivered table yields both the write label and all per-day metadata.
    digest = fingerprint(F.to_json(F.struct("*"))).alias("digest")
    sku_digests = sku_stats.groupBy("edition", DAY).agg(digest).toArrow()
    snapshot_digests = (
        snapshots.groupBy(DAY)
        .agg(digest, fingerprint("product_id").alias("products"))
        .toArrow()
    )
    label = make_write_label(
        *(
            combine_fingerprints(digests["digest"].to_pylist())
            for digests in (sku_digests, snapshot_digests)
        )
    )
    readings_table = outputs.table(maintenance.READINGS_TABLE)
    snapshots_table = outputs.table(maintenance.SNAPSHOTS_TABLE)
    summary_table = outputs.table("category_summary")
    changes_table = outputs.table("category_summary_changes")
    if not changes_table.has(label):

        def apply_backfill(df: DataFrame) -> DataFrame:
            return replace_range(
                get_live_readings(df), get_corrected_readings(df), DAY, backfill_range
            )

        affected_days = collect_distinct_days(
            apply_backfill(outputs.spark.createDataFrame(sku_digests))
        )
        if readings_table.exists():
            all_readings = readings_table.rewrite_days(
                readings_table.read().unionByName(apply_backfill(sku_stats)),
                DAY,
                affected_days,
                label,
            )
        else:
            all_readings = maintenance.create(
                readings_table, apply_backfill(sku_stats), label
            )

        source_fingerprints = {
            row[DAY]: row["products"] for row in snapshot_digests.to_pylist()
        }
        all_snapshots = maintenance.insert_new_snapshots(
            outputs, snapshots, source_fingerprints
        )
        increments = snapshot_increments(
            all_snapshots,
            products,
            "forward",
            excluded_days,
            max(source_fingerprints, default=None),
        )
        facts = [
            all_readings,
            maintenance.write_increments(
                outputs, all_snapshots, increments, run_date, label
            ),
        ]

        def build_summary(*fact_dfs: DataFrame) -> DataFrame:
            reported_products = get_reported_products(products, stores, brands)
            return categories.category_summary(
                categories.product_months(*fact_dfs, reported_products)
            )

        affected_days.update(
            source_fingerprints,
            snapshots_table.days_of(snapshots_table.labelled(label)),
        )
        affected_months = {day.replace(day=1) for day in affected_days}
        if summary_table.exists():
            affected_facts = (
                df.filter(month_of(DAY).isin(list(affected_months))) for df in facts
            )
            summary_table.rewrite_days(
                build_summary(*affected_facts), "date", affected_months, label
            )
        else:
            summary_table.replace(build_summary(*facts), label)

        version = summary_table.labelled(label)
        after = summary_table.read(as_of=version.number)
        before = (
            after.limit(0)
            if version.change == "full"
            else summary_table.read(as_of=version.number - 1)
        )
        changes_table.replace(diff_summaries(before, after), label)
    return changes_table.read(as_of=changes_table.labelled(label).number)


def diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``added`` or ``changed`` category summary keys, with their measures before and after."""

    def nest_measures(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*SUMMARY_KEY, F.struct(*_MEASURES.values()).alias(struct_name))

    joined = join_null_safe(
        nest_measures(after, "after"),
        nest_measures(before, "before"),
        SUMMARY_KEY,
        "left",
    )
    measure_fields = [
        (name, column, side)
        for name, column in _MEASURES.items()
        for side in ("before", "after")
    ]
    return joined.filter(~F.col("after").eqNullSafe(F.col("before"))).select(
        *SUMMARY_KEY,
        F.when(F.col("before").isNull(), "added").otherwise("changed").alias("change"),
        *(
            F.col(side)[column].alias(f"{name}_{side}")
            for name, column, side in measure_fields
        ),
    )
