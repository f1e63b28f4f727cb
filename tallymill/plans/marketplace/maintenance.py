"""Incremental updates to the output copies of the SKU and snapshot tables.

Inputs are never modified. The initial load writes a full copy, partitioned by crawl day unless it is
small. Later updates rewrite only the days that changed, so a rerun writes no rows.
Data collected to the driver is limited to one entry per day.
"""

from collections.abc import Collection
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.dates import DateRange
from tallymill.functions.fingerprints import (
    make_write_label,
    fingerprint,
    source_file_id,
)
from tallymill.operators import sizing
from tallymill.operators.mutations import replace_range, update_from
from tallymill.plans.marketplace.prices import product_prices, refresh_prices
from tallymill.plans.marketplace.skus import (
    PRODUCT_DAY_KEY,
    get_corrected_readings,
    get_live_readings,
)
from tallymill.plans.marketplace.snapshots import apply_increments
from tallymill.session import run_concurrently
from tallymill.sources.tables import Table
from tallymill.sources.warehouse import Outputs
from tallymill.sources.workspace import materialize

READINGS_TABLE = "sku_readings"
SOURCES_TABLE = "sku_reading_sources"
SNAPSHOTS_TABLE = "product_stats"
DAY = "extraction_date"

# Crawl days with incorrectly recorded promotion prices.
FAULTY_PRICE_DAYS = DateRange(date(2021, 7, 1), date(2022, 8, 19))

_SOURCES = pa.schema({DAY: pa.date32(), "corrected": pa.bool_(), "files": pa.string()})


def replace_readings(
    outputs: Outputs, sku_stats: DataFrame, days: DateRange | None
) -> DataFrame:
    """Sync the readings table, using corrections for ``days`` and previously corrected days, and live readings otherwise.

    Readings have no key to distinguish late-arriving rows from existing ones, so a metadata table tracks
    each day's source files, and a day is reloaded when they change.
    """
    readings_table = outputs.table(READINGS_TABLE)
    sources_table = outputs.table(SOURCES_TABLE)
    previous_state = (
        {row[DAY]: row.asDict() for row in sources_table.read().collect()}
        if sources_table.exists()
        else {}
    )
    corrected_days = {
        day for day, source in previous_state.items() if source["corrected"]
    }.union(days or ())
    with_file_id = sku_stats.withColumn("file", source_file_id())
    source_readings = get_live_readings(with_file_id)
    for date_range in DateRange.covering(corrected_days):
        source_readings = replace_range(
            source_readings, get_corrected_readings(with_file_id), DAY, date_range
        )

    file_fingerprints = _collect_daily_fingerprints(source_readings, "file")
    current_state = {
        day: {
            DAY: day,
            "corrected": day in corrected_days,
            "files": file_fingerprints.get(day),
        }
        for day in corrected_days.union(file_fingerprints)
    }
    days_with_data = {
        day
        for state in (previous_state, current_state)
        for day, source in state.items()
        if source["files"]
    }
    changed_days = {
        day
        for day in days_with_data
        if current_state.get(day) != previous_state.get(day)
    }
    readings = source_readings.drop("file")
    label = make_write_label(sorted(current_state.items()))
    updated_readings = (
        readings_table.rewrite_days(readings, DAY, changed_days, label)
        if readings_table.exists()
        else create(readings_table, readings, label)
    )
    if current_state != previous_state:
        sources_table.replace(
            outputs.spark.createDataFrame(
                pa.Table.from_pylist(list(current_state.values()), _SOURCES)
            ).coalesce(1)
        )
    return updated_readings.select(readings.columns)


def backfill_prices(
    outputs: Outputs, sku_stats: DataFrame, snapshots: DataFrame, days: DateRange
) -> list[DataFrame]:
    """Update and return the readings and snapshots tables, with corrected readings and prices for ``days``.

    Prices are recomputed only if the corrections or snapshots for those days have changed.
    """
    table = outputs.table(SNAPSHOTS_TABLE)
    in_range = days.covers(DAY)
    corrections = get_corrected_readings(
        sku_stats.withColumn("file", source_file_id())
    ).filter(in_range)

    def reprice_snapshots() -> DataFrame:
        insert_new_snapshots(outputs, snapshots)
        file_ids = corrections.select("file").union(
            snapshots.filter(in_range).select(source_file_id())
        )
        label = f"prices-{make_write_label(days, *file_ids.agg(fingerprint('file')).first())}"
        if table.has(label):
            return table.read()
        staged_prices = outputs.table("product_price_staging").replace(
            product_prices(corrections)
        )
        if not table.exists():
            return create(
                table,
                refresh_prices(snapshots, staged_prices, days),
                label,
                like=snapshots,
            )
        return _update_snapshots(table, staged_prices, in_range, label)

    return run_concurrently(
        outputs.spark,
        lambda: replace_readings(outputs, sku_stats, days),
        reprice_snapshots,
    )


def insert_new_snapshots(
    outputs: Outputs,
    snapshots: DataFrame,
    source_fingerprints: dict[date, str] | None = None,
) -> DataFrame:
    """Insert missing snapshots into the output table and return it, or return ``snapshots`` if it doesn't exist.

    ``source_fingerprints`` optionally supplies precomputed per-day fingerprints of ``product_id`` in ``snapshots``.
    """
    table = outputs.table(SNAPSHOTS_TABLE)
    if not table.exists():
        return snapshots
    target = table.read()
    source_fingerprints = (
        _collect_daily_fingerprints(snapshots, "product_id")
        if source_fingerprints is None
        else source_fingerprints
    )
    target_fingerprints = _collect_daily_fingerprints(
        filter_by_days(target, source_fingerprints), "product_id"
    )
    changed_days = {
        day
        for day in source_fingerprints
        if source_fingerprints[day] != target_fingerprints.get(day)
    }
    if not changed_days:
        return target
    new_snapshots = filter_by_days(snapshots, changed_days).join(
        filter_by_days(target, changed_days), PRODUCT_DAY_KEY, "left_anti"
    )
    new_snapshots = materialize(new_snapshots, "arrivals")
    return table.rewrite_days(
        target.unionByName(new_snapshots), DAY, collect_distinct_days(new_snapshots)
    )


def write_increments(
    outputs: Outputs,
    snapshots: DataFrame,
    increments: DataFrame,
    run_date: date,
    label: str | None = None,
) -> DataFrame:
    """Write increments to the snapshots table, creating it from ``snapshots`` if it doesn't exist."""
    table = outputs.table(SNAPSHOTS_TABLE)
    if not table.exists():
        return create(
            table,
            apply_increments(snapshots, increments, run_date),
            label,
            like=snapshots,
        )
    if label is not None and table.has(label):
        return table.read()
    # Materialize the increments to find the affected days and avoid rescanning the rest of the history.
    updates = materialize(
        increments.withColumn("update_date", F.lit(run_date)), "increments"
    )
    return _update_snapshots(
        table,
        updates,
        F.col(DAY).isin(list(collect_distinct_days(updates)))
        & F.col("increment_sale").isNull(),
        label,
    )


def create(
    table: Table,
    df: DataFrame,
    label: str | None = None,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Write the initial load. If ``df`` is expensive, pass a similarly sized input as ``like`` for size estimation."""
    like = df if like is None else like
    return table.replace(
        df,
        label,
        partition_by=None if sizing.is_small_input(like) or like.isEmpty() else DAY,
    )


def filter_by_days(df: DataFrame, days: Collection[date]) -> DataFrame:
    return df.filter(F.col(DAY).isin(list(days)))


def collect_distinct_days(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select(DAY).distinct().collect()}


def _update_snapshots(
    table: Table, updates: DataFrame, condition: Column, label: str | None
) -> DataFrame:
    """Apply ``updates`` to the stored snapshots that match ``condition``, rewriting only days with changed values."""
    update_columns = [name for name in updates.columns if name not in PRODUCT_DAY_KEY]
    target = table.read()
    current_values = target.filter(condition).select(
        *PRODUCT_DAY_KEY, F.struct(*update_columns).alias("current")
    )
    changes = (
        updates.join(current_values, PRODUCT_DAY_KEY)
        .filter(F.struct(*update_columns) != F.col("current"))
        .drop("current")
    )
    changes = materialize(changes, "changes")
    return table.rewrite_days(
        update_from(target, changes, PRODUCT_DAY_KEY, update_columns),
        DAY,
        collect_distinct_days(changes),
        label,
    )


def _collect_daily_fingerprints(df: DataFrame, column: str) -> dict[date, str]:
    return dict(df.groupBy(DAY).agg(fingerprint(column)).collect())
