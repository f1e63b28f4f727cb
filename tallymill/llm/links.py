"""Group linked documents into connected components."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tallymill.llm.batches import Batches, Columns, map_batches
from tallymill.operators.components import connected_components
from tallymill.sources.workspace import materialize

_LINKS_PER_TASK = 1_000_000


def find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components``, first contracting each partition's edges into star graphs to reduce iterations."""
    edges = materialize(edges, "links")
    partitioned_edges = edges.repartition(
        max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    )
    return connected_components(
        map_batches(
            partitioned_edges, _contract_to_stars, "doc_id bigint, other_id bigint"
        )
    )


def _contract_to_stars(batches: Batches) -> Iterator[Columns]:
    if edges := [
        np.stack([column.to_numpy() for column in batch]) for batch in batches
    ]:
        ids, endpoints = np.unique(
            np.concatenate(edges, axis=1).ravel(), return_inverse=True
        )
        parents = np.arange(len(ids))
        while np.ptp(roots := parents[endpoints.reshape(2, -1)], axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
        yield ids, ids[parents]
