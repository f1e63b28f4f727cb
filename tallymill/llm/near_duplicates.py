"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Chosen-path trees cluster the representatives into candidate groups (neighbourhoods).
3. Within a neighbourhood, edges are verified by exact Jaccard similarity, in bounded-size partitions (cells).

A large neighbourhood is first hash-partitioned into cells twice with different salts, which connects nearly
all near-duplicates. Only the outliers left outside its largest component are then compared with all members,
block by block, unless an overlap bound proves that they have no match. Cells return spanning edges rather
than all pairs, so no cell emits more than one row per document.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    Batches,
    Columns,
    Ragged,
    split_batches,
    map_batches,
    map_groups,
    run_starts,
)
from tallymill.llm.chosen_path import Forest, candidate_links, signature, spanning_links
from tallymill.llm.corpus import text_version, select_texts
from tallymill.llm.links import find_components
from tallymill.llm.overlap_bound import find_isolated_docs
from tallymill.llm.words import shingle_sets
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

_SKETCHES_SCHEMA = "doc_id bigint, version bigint, n_shingles bigint, set_high bigint, set_low bigint, signature binary"
_STRIP_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. ``recall`` is the probability of finding a match in the worst case: exactly at the
    threshold, and in the deepest nodes. ``leaf_size`` limits the size of nodes that are compared exhaustively.
    ``block_docs`` and ``block_shingles`` limit the size of a block of full shingle sets; a task holds two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    leaf_size: int = 250
    block_docs: int = 500
    block_shingles: int = 500_000

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an integer ratio, so that a pair exactly at the threshold is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with too few words forms one
    shingle; an empty or null text has no shingles and matches nothing. Rows sharing an id count as one
    document, represented by a deterministically chosen text. Rows with a null id are excluded.
    """
    return _assign_groups(docs, likeness).drop("version")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each group. Rows with a null id are all kept."""
    version_col, kept_id_col, kept_version_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("version", "id", "kept")
    )
    kept_keys = (
        _assign_groups(docs, likeness)
        .filter("kept")
        .select("doc_id", "version")
        .toDF(kept_id_col, kept_version_col)
    )
    join_condition = (F.col("doc_id") == F.col(kept_id_col)) & (
        F.col(version_col) == F.col(kept_version_col)
    )
    kept_docs = docs.withColumn(version_col, text_version()).join(
        kept_keys, join_condition, "left_semi"
    )
    return (
        kept_docs.dropDuplicates(["doc_id", version_col])
        .drop(version_col)
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _assign_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    forest = Forest.for_recall(likeness.threshold, likeness.recall, likeness.leaf_size)
    corpus = (
        select_texts(docs).dropna(subset="doc_id").withColumn("version", text_version())
    )
    sketches = _compute_sketches(corpus, likeness)
    fingerprint_cols = ["set_high", "set_low"]
    first_doc = F.min_by(
        F.struct("doc_id", "version", "n_shingles", "signature"), "doc_id"
    ).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy(fingerprint_cols)
        .agg(first_doc)
        .select(*fingerprint_cols, "first.*")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    neighbourhoods = _with_roots(
        find_components(
            candidate_links(distinct_sets.select("doc_id", "signature"), forest)
        )
    )
    members = neighbourhoods.toDF("doc_id", "neighbourhood").join(
        distinct_sets, "doc_id"
    )
    members = members.join(corpus, ["doc_id", "version"]).select(
        "neighbourhood", "doc_id", "n_shingles", "text"
    )
    # Deduplicate first, since all copies of a row would hash to the same cell.
    members = materialize(members.distinct(), "candidates")
    components = _verified_components(members, likeness).toDF("first_id", "component")

    set_components = distinct_sets.select(
        *fingerprint_cols, F.col("doc_id").alias("first_id")
    ).join(components, "first_id", "left")
    labelled = join_skewed(
        sketches.drop("signature"), set_components, fingerprint_cols, "left"
    )
    component = F.coalesce("component", "first_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "version",
    )


def _compute_sketches(corpus: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash signature of the shingle set for each id."""

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], likeness.shingle_words)
            fingerprints = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            signatures = [
                signature(shingles) if len(shingles) else None for shingles in sets
            ]
            yield batch["doc_id"], batch["version"], list(map(len, sets)), fingerprints[
                0::2
            ], fingerprints[1::2], signatures

    sketches = map_batches(corpus, sketch_batches, _SKETCHES_SCHEMA)
    deduplicated = sketches.groupBy("doc_id").agg(
        F.max_by(F.struct(*sketches.columns[1:]), "version").alias("sketch")
    )
    return materialize(deduplicated.select("doc_id", "sketch.*"), "sketches")


def _with_roots(components: DataFrame) -> DataFrame:
    return components.union(
        components.select("component").distinct().select("component", "component")
    )


def _verified_components(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the connected components of each neighbourhood's verified edges, in ``find_components`` format."""
    block_counts = _block_counts(members, likeness, "blocks")
    salts = F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    salted = join_skewed(members, block_counts, ["neighbourhood"]).withColumn(
        "deal", salts
    )
    components = find_components(
        _verify_cells(
            _assign_cell(salted, "deal", _assign_block("blocks", "deal")), likeness
        )
    )

    multi_block_members = join_skewed(
        members, block_counts.filter("blocks > 1"), ["neighbourhood"]
    )
    outliers = _drop_isolated_docs(
        materialize(
            _outside_largest_component(multi_block_members, components), "strays"
        ),
        multi_block_members,
        likeness,
    )
    if outliers.isEmpty():
        return components
    outlier_block_counts = _block_counts(outliers, likeness, "stray_blocks")
    outliers, multi_block_members = (
        join_skewed(df, outlier_block_counts, ["neighbourhood"])
        for df in (outliers, multi_block_members)
    )
    outlier_cells = _assign_cell(
        outliers.withColumn("other", _explode_blocks("blocks")),
        _assign_block("stray_blocks"),
        "other",
    )
    member_cells = _assign_cell(
        multi_block_members.withColumn("other", _explode_blocks("stray_blocks")),
        "other",
        _assign_block("blocks"),
    )
    return find_components(
        components.union(_verify_cells(outlier_cells.union(member_cells), likeness))
    )


def _outside_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members outside the largest component of their neighbourhood."""
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = labelled.groupBy("neighbourhood", "component").count()
    largest = sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    return join_skewed(
        labelled, materialize(largest, "largest"), ["neighbourhood"]
    ).filter("component != largest")


def _drop_isolated_docs(
    outliers: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune outliers that the overlap bound proves have no match.

    The bound costs one pass over a neighbourhood, as does each outlier block, so it is only applied
    where there are at least two outlier blocks.
    """
    multi_block_neighbourhoods = _block_counts(
        outliers, likeness, "stray_blocks"
    ).filter("stray_blocks > 1")
    if multi_block_neighbourhoods.isEmpty():
        return outliers
    members = join_skewed(
        members, multi_block_neighbourhoods, ["neighbourhood"], "left_semi"
    )
    isolated_ids = find_isolated_docs(
        members, likeness.exact_threshold, likeness.shingle_words
    )
    return materialize(outliers.join(isolated_ids, "doc_id", "left_anti"), "contenders")


def _block_counts(
    members: DataFrame, likeness: SimilarityConfig, name: str
) -> DataFrame:
    required_blocks = F.greatest(
        F.count("*") / likeness.block_docs,
        F.sum("n_shingles") / likeness.block_shingles,
    )
    return materialize(
        members.groupBy("neighbourhood").agg(F.ceil(required_blocks).alias(name)),
        "blocks",
    )


def _assign_block(count: str, *salt: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *salt), F.col(count))


def _explode_blocks(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _assign_cell(members: DataFrame, *cell_keys: Column | str) -> DataFrame:
    return members.select(
        F.xxhash64("neighbourhood", *cell_keys).alias("cell"), "doc_id", "text"
    )


def _verify_cells(cells: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    return map_groups(
        cells,
        "cell",
        partial(_exact_jaccard_links, likeness=likeness),
        "doc_id bigint, other_id bigint",
    )


def _exact_jaccard_links(
    parts: Batches, likeness: SimilarityConfig
) -> Iterator[Columns]:
    """Yield a cell's spanning edges, computing intersection sizes as a matrix product over shared shingles."""
    cell = pa.concat_batches(parts)
    sets = shingle_sets(cell["text"], likeness.shingle_words)
    shingles = Ragged.of(np.concatenate(sets), list(map(len, sets)))
    order = np.argsort(shingles.values)
    doc_freqs = np.diff(run_starts(shingles.values[order]), append=len(order))
    postings = Ragged.of(
        shingles.row_numbers[order][np.repeat(doc_freqs > 1, doc_freqs)],
        doc_freqs[doc_freqs > 1],
    )
    col_indices = postings.row_numbers
    width = min(_STRIP_SIZE, len(postings.lengths))
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(postings.lengths), _STRIP_SIZE):
        entries = slice(*np.searchsorted(col_indices, [start, start + _STRIP_SIZE]))
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[postings.values[entries], col_indices[entries] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = shingles.lengths[:, None] + shingles.lengths - intersection
    threshold = likeness.exact_threshold
    yield spanning_links(
        cell["doc_id"].to_numpy(),
        intersection * threshold.denominator >= union * threshold.numerator,
    )
