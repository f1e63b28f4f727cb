"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` lexicographically with nulls lowest.

    The result contains the keys, ``columns`` and, if ``count_as`` is set, a per-key row count with
    that name. Partial aggregation means each task shuffles only one row per key.
    """
    count_cols = [] if count_as is None else [count_as]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*columns)).alias("_best"),
        *(F.count("*").alias(name) for name in count_cols)
    )
    return aggregated_df.select(*keys, "_best.*", *count_cols)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key in the given sort order.

    For small limits, Spark applies the limit in each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
