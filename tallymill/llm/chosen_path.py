"""Near-duplicate candidate generation using Chosen Path trees over MinHash signatures.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
All documents start at the root of each tree. Each node samples a few signature positions and routes
documents to child nodes keyed by the MinHash value at each position. Sampling ``1 / threshold``
positions on average gives a pair at the threshold one shared child in expectation, while less
similar pairs are quickly separated. Small nodes are compared pairwise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    Batches,
    Columns,
    Ragged,
    flat,
    map_batches,
    map_groups,
)
from tallymill.llm.links import find_components
from tallymill.llm.words import extend, mix64
from tallymill.sources.workspace import materialize

POSITIONS = 128
LEVELS_PER_PASS, MAX_PASSES = 4, 4

_MULTIPLIERS = mix64(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | 1
_PERMUTATIONS = _MULTIPLIERS.astype(np.uint32)[:, None]
_STRIP, _PATHS_AT_ONCE = 2048, 10_000


@dataclass(frozen=True)
class Forest:
    """Forest parameters, including the tree count and the matching signature positions needed for an exact check."""

    threshold: float
    trees: int
    min_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Return the smallest forest that achieves ``recall`` for pairs at the threshold, even at maximum depth."""
        if not (0.3 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )
        in_lower_tail = (
            np.cumsum(_agreement_probabilities(threshold)) <= (1 - recall) / 1000
        )
        forest = cls(threshold, 1, int(in_lower_tail.sum()), leaf_size)
        while forest.recall(threshold, LEVELS_PER_PASS * MAX_PASSES) < recall:
            forest = replace(forest, trees=forest.trees + 1)
        return forest

    def recall(self, similarity: float, depth: int) -> float:
        """Return the probability that a pair shares a node at ``depth`` in any tree and meets ``min_agreement``."""
        p_mismatch = 1 - np.arange(POSITIONS + 1) / POSITIONS
        p_extra_pick, picks = math.modf(1 / self.threshold)
        p_miss = np.zeros(POSITIONS + 1)
        for _ in range(depth):
            p_branch_miss = p_mismatch + (1 - p_mismatch) * p_miss
            p_miss = p_branch_miss**picks * (
                1 - p_extra_pick + p_extra_pick * p_branch_miss
            )
        return float(
            (_agreement_probabilities(similarity) * (1 - p_miss**self.trees))[
                self.min_agreement :
            ].sum()
        )


def signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a non-empty shingle set, with 16 bits for each of 128 permutations."""

    def select_min_hashes(hashes: np.ndarray) -> np.ndarray:
        return hashes[(_PERMUTATIONS * (hashes.astype(np.uint32) | 1)).argmin(axis=1)]

    while len(shingles) > _STRIP:
        shingles = np.concatenate(
            [
                select_min_hashes(shingles[i : i + _STRIP])
                for i in range(0, len(shingles), _STRIP)
            ]
        )
    return (select_min_hashes(shingles) * _MULTIPLIERS >> 48).astype("<u2").tobytes()


def candidate_links(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return edges (``doc_id``, ``other_id``) that connect near-duplicate candidates directly or transitively.

    ``signatures`` has one ``signature`` per ``doc_id``. Each node emits at most one edge per member. An
    oversized node that barely shrank in a pass holds mutually similar documents that further splits would
    not separate. It is treated as a dense cluster (``crowd``), as is any node still oversized at maximum
    depth, and all its members become candidates. Dense clusters overlap across trees, so they are merged
    first, and leaves contained in a single cluster are skipped.
    """
    dense_size_ratio = (forest.min_agreement / POSITIONS) ** LEVELS_PER_PASS
    roots = F.sequence(F.lit(1).cast("bigint"), F.lit(forest.trees)).alias("nodes")
    frontier = signatures.select(
        "doc_id",
        "signature",
        roots,
        F.array_repeat(F.lit(math.inf), forest.trees).alias("sizes"),
    )
    leaves, dense_clusters = [], []
    for passes_left in reversed(range(MAX_PASSES)):
        descend = partial(_descend_trees, picks=1 / forest.threshold)
        members = map_batches(
            frontier, descend, "node bigint, doc_id bigint, size_above double"
        )
        sizes = members.groupBy("node").agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("other_id"),
            F.max("size_above").alias("size_above"),
        )
        is_terminal = (F.col("size") >= dense_size_ratio * F.col("size_above")) | F.lit(
            passes_left == 0
        )
        node_type = (
            F.when(F.col("size") <= forest.leaf_size, "leaf")
            .when(is_terminal, "crowd")
            .otherwise("branch")
        )
        nodes = materialize(
            sizes.filter("size > 1").select(
                "node", "size", "other_id", node_type.alias("fate")
            ),
            "nodes",
        )
        assignments = materialize(
            members.select("node", "doc_id").join(nodes, "node"), "members"
        )
        leaves.append(assignments.filter("fate = 'leaf'").select("node", "doc_id"))
        node_types = {row.fate for row in nodes.select("fate").distinct().collect()}
        if "crowd" in node_types:
            dense_clusters.append(
                assignments.filter("fate = 'crowd'").select("doc_id", "other_id")
            )
        if "branch" not in node_types:
            break
        frontier = _nodes_by_document(assignments.filter("fate = 'branch'")).join(
            signatures, "doc_id"
        )
    leaves = _distinct_leaves(reduce(DataFrame.union, leaves))
    if not dense_clusters:
        return _leaf_links(leaves, signatures, forest)
    merged_clusters = find_components(reduce(DataFrame.union, dense_clusters)).toDF(
        "doc_id", "other_id"
    )
    return merged_clusters.union(
        _leaf_links(_unsettled(leaves, merged_clusters), signatures, forest)
    )


def spanning_links(doc_ids: np.ndarray, adjacency: np.ndarray) -> Columns:
    """Link each document to the smallest id in its connected component, given a square adjacency matrix."""
    order = np.argsort(doc_ids)
    doc_ids = doc_ids[order]
    adjacency = adjacency[order][:, order]
    labels = np.arange(len(order), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    is_non_root = doc_ids != doc_ids[labels]
    return doc_ids[is_non_root], doc_ids[labels[is_non_root]]


def _descend_trees(batches: Batches, picks: float) -> Iterator[Columns]:
    """Descend ``LEVELS_PER_PASS`` levels. Sampling is seeded by node id, so a node's members use the same positions."""
    for batch in batches:
        minhashes = _signatures(batch)
        doc_ids = batch["doc_id"].to_numpy()
        sizes = flat(batch["sizes"]).astype(float)
        start_nodes = flat(batch["nodes"]).view(np.uint64)
        rows = pc.list_parent_indices(batch["nodes"]).to_numpy()
        for offset in range(0, len(start_nodes), _PATHS_AT_ONCE):
            nodes = start_nodes[offset : offset + _PATHS_AT_ONCE]
            paths = offset + np.arange(len(nodes))
            for _ in range(LEVELS_PER_PASS):
                counts = (picks + mix64(nodes) / 2.0**64).astype(np.intp)
                branches = Ragged.of(np.repeat(paths, counts), counts)
                paths = branches.values
                branch_ids = extend(
                    np.repeat(nodes, counts), branches.places.view(np.uint64)
                )
                nodes = extend(
                    branch_ids, minhashes[rows[paths], branch_ids % POSITIONS]
                )
            yield nodes.view(np.int64), doc_ids[rows[paths]], sizes[paths]


def _nodes_by_document(members: DataFrame) -> DataFrame:
    """Collect each document's ``nodes`` and ``sizes`` into one row so that its signature is transferred only once."""
    grouped = members.groupBy("doc_id").agg(
        F.collect_list(F.struct("node", "size")).alias("places")
    )
    return grouped.select(
        "doc_id",
        F.col("places.node").alias("nodes"),
        F.col("places.size").alias("sizes"),
    )


def _distinct_leaves(leaves: DataFrame) -> DataFrame:
    """Deduplicate leaves by membership, which usually repeats across trees. Return ``leaf`` and ``doc_id`` rows."""
    distinct = (
        leaves.groupBy("node")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    return distinct.withColumn("leaf", F.xxhash64("ids")).select(
        "leaf", F.explode("ids").alias("doc_id")
    )


def _unsettled(leaves: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop leaves contained in a single merged cluster, as they add no connections. Other leaves keep all members."""
    cluster_id = F.coalesce("other_id", "doc_id")
    leaf_window = Window.partitionBy("leaf")
    is_mixed = F.min(cluster_id).over(leaf_window) != F.max(cluster_id).over(
        leaf_window
    )
    return (
        leaves.join(clusters, "doc_id", "left")
        .withColumn("mixed", is_mixed)
        .filter("mixed")
        .select(leaves.columns)
    )


def _leaf_links(leaves: DataFrame, signatures: DataFrame, forest: Forest) -> DataFrame:
    """Generate candidate edges by comparing signatures pairwise within each leaf."""

    def compare_signatures(batches: Batches) -> Iterator[Columns]:
        leaf = pa.concat_batches(batches)
        minhashes = _signatures(leaf)
        agreement = (minhashes[:, None] == minhashes).sum(axis=2, dtype=np.uint8)
        yield spanning_links(
            leaf["doc_id"].to_numpy(), agreement >= forest.min_agreement
        )

    return map_groups(
        leaves.join(signatures, "doc_id"),
        "leaf",
        compare_signatures,
        "doc_id bigint, other_id bigint",
    )


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.utf8(batch["signature"]).values.view("<u2").reshape(-1, POSITIONS)


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching signature positions for a pair."""
    return np.array(
        [
            math.comb(POSITIONS, k)
            * similarity**k
            * (1 - similarity) ** (POSITIONS - k)
            for k in range(POSITIONS + 1)
        ]
    )
