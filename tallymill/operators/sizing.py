"""Size checks for choosing execution plans, based on storage size and thresholds from the Spark configuration."""

import math

from pyspark.sql import DataFrame

from tallymill.sources.workspace import materialize


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the storage size of the DataFrame's largest source table. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(_get_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the DataFrame's source tables are small enough that Spark reads each in a single task."""
    conf = _get_sql_conf(df)
    return estimate_input_bytes(df) <= min(
        conf.filesOpenCostInBytes(), conf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with large source tables so its size is known and it can be reused."""
    return df if is_small_input(df) else materialize(df, "measured")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    return (
        _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        _get_sql_conf(df).numShufflePartitions(),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def estimate_partition_count(
    df: DataFrame, row_count: int, rows_per_partition: int
) -> int:
    """Return a partition count that uses every core and caps partitions at roughly ``rows_per_partition`` rows."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_partition),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if too few input splits would leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = (
        2 * estimate_input_bytes(df)
        < parallelism * _get_sql_conf(df).filesOpenCostInBytes()
    )
    return df.repartition(parallelism) if has_few_splits else df


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
