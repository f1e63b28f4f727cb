"""Corpus table schemas and helpers for reading, identifying and sampling rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.skew import join_skewed
from tallymill.sources import storage
from tallymill.sources.workspace import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.join(folder, f"{name}.parquet")
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def text_version(text: Column | str = "text") -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return F.xxhash64(null_to_empty(text))


def apply_to_distinct_rows(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to distinct (``doc_id``, ``text``, ``version``) rows and join the results back to ``docs``.

    ``transform`` must return one row per input row, including its id and version. Only rows with
    duplicate ids have their texts compared.
    """
    df = select_texts(docs).withColumn("version", text_version())
    join_keys = ["doc_id", "version"]
    dup_ids = materialize(
        df.groupBy("doc_id").count().filter("count > 1").drop("count"), "repeated-ids"
    )
    if dup_ids.isEmpty():
        return transform(df).drop("version")
    unique_df, dup_df = (
        join_skewed(df, dup_ids, ["doc_id"], how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    results = materialize(
        transform(unique_df.unionByName(dup_df.distinct())), "distinct-results"
    )
    return join_skewed(df.select(join_keys), results, join_keys, null_safe=True).drop(
        "version"
    )


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` so that splits are reproducible across runs and tools."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows by content hash, independently of row order and partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(size)
