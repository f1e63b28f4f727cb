"""Subtotals and unpivoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_subtotal(
    df: DataFrame,
    keys: Sequence[str],
    dimension: str,
    label: str,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by ``keys`` and ``dimension``, computing subtotals across the dimension in the same pass.

    Subtotal rows use ``label`` as their dimension value, so null remains an ordinary value. Input rows
    that already have this label count only towards the subtotal, which keeps the output key unique.
    """
    grouped_df = df.groupingSets(
        [[*keys, dimension], list(keys)], *keys, dimension
    ).agg(
        (F.grouping(dimension) == 1).alias("_subtotal"),
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    is_subtotal = F.col("_subtotal")
    return (
        grouped_df.filter(is_subtotal | ~F.col(dimension).eqNullSafe(label))
        .withColumn(dimension, F.when(is_subtotal, label).otherwise(F.col(dimension)))
        .drop("_subtotal")
    )


def unpivot(
    df: DataFrame, label_col: str, column_groups: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Expand each row into one row per column group, adding the group's columns and its name as ``label_col``."""
    group_structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(column) for column, value in columns.items())
        )
        for name, columns in column_groups.items()
    ]
    return df.select("*", F.inline(F.array(*group_structs)))
