"""An overlap bound that finds documents with no near-duplicate in their neighbourhood, without comparing pairs.

Two sets match only if their intersection is at least ``threshold / (1 + threshold)`` of their summed sizes. A
shingle unique to one document cannot be in an intersection, so its shared shingle count gives a maximum
partner size (``reach``). A match requires each set's size to be within the other's reach. This prunes any
number of templated pages that each have just enough unique content to fall below the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import Batches, Columns, Ragged, split_batches, map_batches
from tallymill.llm.words import extend, shingle_sets
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

_SIZE_KEYS = ["neighbourhood", "n_shingles"]


def find_isolated_docs(
    members: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ``doc_id`` of members that provably match no other. May miss some, but has no false positives.

    ``members`` has one row per ``doc_id``, with its ``neighbourhood``, ``text`` and ``n_shingles``. A member
    whose size is within its own ``reach`` is never returned.
    """
    shared_count = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    max_size_sum = F.call_function(
        "div",
        shared_count * sum(threshold.as_integer_ratio()),
        F.lit(threshold.numerator),
    )
    bounds = members.select("doc_id", *_SIZE_KEYS).join(
        _count_unshared_shingles(members, shingle_words), "doc_id", "left"
    )
    bounds = materialize(
        bounds.withColumn("reach", max_size_sum - F.col("n_shingles")), "reaches"
    )
    joined = join_skewed(
        bounds, materialize(_min_partner_sizes(bounds), "partners"), _SIZE_KEYS
    )
    return joined.filter("smallest_partner IS NULL OR smallest_partner > reach").select(
        "doc_id"
    )


def _count_unshared_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each member, omitting members with none. Shingles are pre-aggregated per batch."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            shingles = Ragged.of(np.concatenate(sets), list(map(len, sets)))
            neighbourhood_ids, doc_ids = (
                batch[name].to_numpy()[shingles.row_numbers]
                for name in ("neighbourhood", "doc_id")
            )
            shingle_keys = extend(
                neighbourhood_ids.view(np.uint64), shingles.values
            ).view(np.int64)
            unique_keys, first_indices, counts = np.unique(
                shingle_keys, return_index=True, return_counts=True
            )
            yield unique_keys, doc_ids[first_indices], counts

    texts = members.select("neighbourhood", "doc_id", "text")
    partial_counts = map_batches(
        texts, count_doc_frequencies, "shingle bigint, doc_id bigint, holders bigint"
    )
    doc_freqs = partial_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    )
    return (
        doc_freqs.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )


def _min_partner_sizes(bounds: DataFrame) -> DataFrame:
    """For each set size in a neighbourhood, return the size of the smallest member whose ``reach`` covers it.

    The window has one row per distinct size and reach, so it is bounded by the longest text, not the member count.
    """
    min_size_by_reach = (
        bounds.groupBy("neighbourhood", "reach")
        .agg(F.min("n_shingles"))
        .toDF(*_SIZE_KEYS, "smallest_partner")
    )
    sizes = min_size_by_reach.unionByName(
        bounds.select(_SIZE_KEYS).distinct(), allowMissingColumns=True
    )
    size_desc_window = Window.partitionBy("neighbourhood").orderBy(F.desc("n_shingles"))
    return sizes.withColumn(
        "smallest_partner", F.min("smallest_partner").over(size_desc_window)
    ).distinct()
