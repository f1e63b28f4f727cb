"""Dense ranking, top-k selection, pagination and exact medians over groups of any size.

A plain window sorts an entire group in one task, so it is only used when the input is known to be
small. Otherwise, each group's values are bucketed into narrow logarithmic bands. Each band is sorted
independently, and only the band sizes are combined to compute each band's cumulative offset.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators import sizing
from tallymill.operators.joins import join_null_safe
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

# Each band has a relative width of 1/4096, so a group of 38-digit decimals has under a million bands.
BAND_RESOLUTION = 4096
# Number of salt buckets used to prefilter top-k candidates.
HEATS = 64
# Maximum number of rows, excluding ties, that the task extracting a page has to skip.
MAX_SKIPPED_ROWS = 100_000


def dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    name: str = "rank",
    *,
    nulls_first: bool = True,
) -> DataFrame:
    """Rank a numeric measure in descending order within each group. Ties share a rank and leave no gaps."""
    df = sizing.materialize_if_large(df)
    if sizing.is_small_input(df):
        return df.withColumn(name, _window_rank(group_cols, measure, nulls_first))

    band_keys = [*group_cols, "_band"]
    values_df = (
        df.select(*group_cols, measure).distinct().withColumn("_band", _band(measure))
    )
    bands_df = _band_offsets(
        values_df, group_cols, F.count("*"), _descending("_band", nulls_first)
    )
    local_ranks_df = values_df.withColumn(
        "_place", _window_rank(band_keys, measure, nulls_first)
    )
    ranks_df = join_null_safe(local_ranks_df, bands_df, band_keys).select(
        *group_cols,
        measure,
        (F.col("_before") + F.col("_place")).cast("int").alias(name),
    )
    return join_skewed(df, ranks_df, [*group_cols, measure], null_safe=True)


def top_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    length: int,
    *,
    nulls_first: bool = True,
) -> DataFrame:
    """Return rows whose descending dense ``rank`` within their group is at most ``length``, including ties.

    For large inputs, only distinct values are ranked, and each task emits at most ``length`` per group.
    The top values are then joined back to the rows, so a large set of ties never lands in a single task.
    """
    df = sizing.materialize_if_large(df)
    if sizing.is_small_input(df):
        return _filter_by_window_rank(df, group_cols, measure, length, nulls_first)
    top_values_df = _filter_by_window_rank(
        df.select(*group_cols, measure).distinct(),
        group_cols,
        measure,
        length,
        nulls_first,
    )
    return join_skewed(df, top_values_df, [*group_cols, measure], null_safe=True)


def prefilter_top_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    length: int,
    *,
    nulls_first: bool = True,
) -> DataFrame:
    """Prune, in one pass, most rows that ``top_ranks`` would exclude for this or any coarser grouping.

    A row in its group's top k is also in the top k of any subset containing it. Each group is therefore
    salted into buckets, to which Spark applies the rank limit in each task before the shuffle. Values are
    compared as doubles, which is faster than decimals. Precision loss can only add ties, retaining more rows.
    """
    salted_df = df.withColumns(
        {
            "_heat": F.spark_partition_id() % HEATS,
            "_rough": F.col(measure).cast("double"),
        }
    )
    return _filter_by_window_rank(
        salted_df, [*group_cols, "_heat"], "_rough", length, nulls_first
    ).drop("_heat", "_rough", "rank")


def page(
    df: DataFrame, order: Sequence[Column], page_number: int, size: int
) -> DataFrame:
    """Return page ``page_number`` (1-based) of the rows in ascending ``order``, with each row's ``position``."""
    if page_number < 1 or size < 1:
        raise ValueError("page number and size start at 1")
    offset = (page_number - 1) * size
    keyed_df = df.select(F.struct(*order).alias("_order"), F.struct("*").alias("_row"))
    keyed_df, remaining_offset = _narrow_to_page(keyed_df, offset, size)
    page_df = keyed_df.orderBy("_order").offset(remaining_offset).limit(size)
    sorted_page_df = page_df.agg(
        F.sort_array(F.collect_list(F.struct("_order", "_row"))).alias("_page")
    )
    return sorted_page_df.select(
        F.posexplode("_page._row").alias("_index", "_row")
    ).select((F.col("_index").cast("bigint") + offset + 1).alias("position"), "_row.*")


def exact_median(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, weight: str, name: str
) -> DataFrame:
    """Compute the median per group from a frequency table with one row per group and distinct value.

    With an even number of observations, the median is the mean of the middle two. Null values are ignored,
    and all-null groups are omitted. Only the bands containing the middle observations are sorted.
    """
    band_keys = [*group_cols, "_band"]
    values_df = counts.filter(F.col(value_col).isNotNull()).withColumn(
        "_band", _band(value_col)
    )
    bands_df = _band_offsets(
        values_df, group_cols, F.sum(weight), F.asc("_band")
    ).withColumn("_total", F.sum("_size").over(Window.partitionBy(*group_cols)))

    def contains_midpoint(offset: Column, size: Column) -> Column:
        return (2 * offset <= F.col("_total")) & (
            2 * (offset + size) >= F.col("_total")
        )

    candidates_df = join_null_safe(
        values_df,
        bands_df.filter(contains_midpoint(F.col("_before"), F.col("_size"))),
        band_keys,
    )
    preceding_weight = F.col("_before") + _sum_before(
        weight, band_keys, F.asc(value_col)
    )
    middle_values_df = candidates_df.withColumn("_before", preceding_weight).filter(
        contains_midpoint(F.col("_before"), F.col(weight))
    )
    return middle_values_df.groupBy(*group_cols).agg(F.avg(value_col).alias(name))


def _narrow_to_page(df: DataFrame, offset: int, size: int) -> tuple[DataFrame, int]:
    """Reduce a large offset by recursively range-partitioning and pruning partitions that do not overlap the page."""
    if offset <= MAX_SKIPPED_ROWS:
        return df, offset
    partitioned_df = df.repartitionByRange(
        max(sizing.get_shuffle_partitions(df), 2), "_order"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id()), "page-ranges"
    )
    row_counts = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    start_offsets = dict(zip(row_counts, accumulate(row_counts.values(), initial=0)))
    overlapping_ids = [
        range_id
        for range_id, start in start_offsets.items()
        if offset - row_counts[range_id] < start < offset + size
    ]
    if not overlapping_ids:
        return df.limit(0), 0
    df, offset = (
        partitioned_df.filter(F.col("_range").isin(overlapping_ids)).drop("_range"),
        offset - start_offsets[overlapping_ids[0]],
    )
    return (
        (df, offset)
        if len(overlapping_ids) == len(row_counts)
        else _narrow_to_page(df, offset, size)
    )


def _filter_by_window_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    length: int,
    nulls_first: bool,
) -> DataFrame:
    return df.withColumn("rank", _window_rank(group_cols, measure, nulls_first)).filter(
        F.col("rank") <= length
    )


def _window_rank(
    partition_cols: Sequence[str], measure: str, nulls_first: bool
) -> Column:
    return F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(_descending(measure, nulls_first))
    )


def _descending(column: str, nulls_first: bool) -> Column:
    return F.desc_nulls_first(column) if nulls_first else F.desc_nulls_last(column)


def _band(value_col: str) -> Column:
    """Map values to monotonically non-decreasing integer band IDs. NaN sorts highest, so it shares the top band."""
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(math.inf))
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BAND_RESOLUTION)


def _band_offsets(
    values_df: DataFrame, group_cols: Sequence[str], size: Column, order: Column
) -> DataFrame:
    """Return one row per group and band, with its ``_size`` and the total size of preceding bands as ``_before``."""
    bands_df = values_df.groupBy(*group_cols, "_band").agg(size.alias("_size"))
    return bands_df.withColumn("_before", _sum_before("_size", group_cols, order))


def _sum_before(column: str, partition_cols: Sequence[str], order: Column) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(cumulative_window) - F.col(column)
