"""UPDATE, DELETE and MERGE as functions from the old state of a table to the new one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.dates import DateRange
from tallymill.functions.text import first_matching_label


def align_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Fit rows to a table's columns by name. Missing columns are null; unknown ones are refused."""
    supplied = set(rows.columns)
    unknown = supplied - set(schema.names)
    if unknown:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")
    return rows.select(
        [
            (F.col(field.name) if field.name in supplied else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.toNullable()
        ]
    )


def update_where(
    target: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Assign columns where the condition is true. All expressions see the old row."""
    return target.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where the condition is true; a null condition keeps its row."""
    return target.filter(~condition | condition.isNull())


def replace_range(
    target: DataFrame, source: DataFrame, column: str, days: DateRange
) -> DataFrame:
    """Swap the target's rows of a date range for the source's, even on days that the source lacks."""
    within = days.covers(column)
    return delete_where(target, within).unionByName(
        align_columns(source.filter(within), target.schema)
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Overwrite ``columns`` of the target rows whose key is in the source, with nulls too.

    ``where`` restricts the update to some target rows. The others bypass the join and its shuffle.
    The action that computes the result fails if the source repeats a key.
    """
    if where is not None:
        return delete_where(target, where).unionByName(
            update_from(target.filter(where), source, keys, columns)
        )
    joined = target.join(
        _prepare_merge_source(source, keys, columns), list(keys), "left"
    )
    updated = update_where(
        joined, F.col("_in_source"), {name: F.col(f"_new_{name}") for name in columns}
    )
    return updated.select(target.columns)


def fill_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    guard: str,
) -> DataFrame:
    """Like ``update_from``, but only for rows whose stored ``guard`` column is still null."""
    return update_from(target, source, keys, columns, where=F.col(guard).isNull())


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Insert the source rows with new keys, and overwrite only ``columns`` for known keys.

    The added column ``action`` says whether a row was ``inserted``, ``updated`` or ``kept``.
    The action that computes the result fails if the source repeats a key.
    """
    values = [name for name in target.columns if name not in keys]
    changes = _prepare_merge_source(align_columns(source, target.schema), keys, values)
    joined = target.withColumn("_in_target", F.lit(True)).join(
        changes, list(keys), "full"
    )
    is_new = F.col("_in_target").isNull()
    in_source = F.col("_in_source")
    merged = joined.withColumns(
        {
            name: F.when(
                in_source if name in columns else is_new, F.col(f"_new_{name}")
            ).otherwise(F.col(name))
            for name in values
        }
    )
    action = first_matching_label(
        {"inserted": is_new, "updated": in_source}, default="kept"
    )
    return merged.select(*target.columns, action.alias("action"))


def _prepare_merge_source(
    source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Prefix the source's columns with ``_new_`` and check its keys within the shuffle that the join needs."""
    grouped = source.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        *(F.first(name).alias(f"_new_{name}") for name in columns),
    )
    refusal = F.raise_error(
        F.concat(F.lit("the source repeats the key "), F.to_json(F.struct(*keys)))
    )
    checked = grouped.filter(F.when(F.col("_rows") > 1, refusal).otherwise(True))
    return checked.withColumn("_in_source", F.lit(True)).drop("_rows")
