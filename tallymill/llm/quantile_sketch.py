"""Mergeable quantile sketches, stored as rows and computed with DataFrame functions only.

Implements Masson, Rim and Lee, "DDSketch" (2019): a count per bucket, with logarithmically
spaced buckets. Every quantile is accurate to within ``RELATIVE_ERROR``, and merging just sums the
counts, so the result never depends on row order or partitioning. A sketch has about 115 buckets per
order of magnitude between its smallest positive value and its largest, regardless of the number of values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return a ``count`` per key and ``bucket`` for non-negative values. Zero has a null bucket; nulls are skipped."""
    bucket = F.ceil(F.log(column) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.dropna(subset=column).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, for example to roll up finer-grained keys or combine batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge the sketches for each key and return the ``count`` of values and each named quantile."""
    key_window = Window.partitionBy(*keys)
    cumulative = merge_sketches(sketches, keys).withColumns(
        {
            "up_to": F.sum("count").over(
                key_window.orderBy(F.asc_nulls_first("bucket"))
            ),
            "total": F.sum("count").over(key_window),
        }
    )
    bucket_value = F.coalesce(
        F.pow(_BUCKET_GROWTH_FACTOR, F.col("bucket")) * 2 / (1 + _BUCKET_GROWTH_FACTOR),
        F.lit(0.0),
    )
    rank_conditions = {
        name: F.col("up_to") >= p * F.col("total") for name, p in probabilities.items()
    }
    quantile_exprs = [
        F.min(F.when(condition, bucket_value)).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_exprs)
