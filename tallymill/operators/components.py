"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It takes
about log(n) iterations for a path of n nodes and never increases the edge count. A node's neighbours
are only accessed through a min aggregation, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.skew import join_skewed, with_group_totals
from tallymill.sources.workspace import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Map each node to the smallest node ID in its connected component.

    ``df`` is an edge list with two columns of node IDs. The result has ``node`` and ``component``
    columns and omits the row for the smallest node of each component.
    """
    src_col, dst_col = df.columns
    oriented_df = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    )
    edges_df = materialize(oriented_df.distinct(), "components")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "components")
    return edges_df.withColumnRenamed("neighbour", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its destination's smallest out-neighbour, if there is one."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("lowest")
    )
    joined_df = join_skewed(edges_df, min_neighbours_df, ["neighbour"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "neighbour").alias("neighbour")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the smallest of those neighbours."""
    with_min_df = with_group_totals(edges_df, ["node"], {"lowest": F.min("neighbour")})
    src_node = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return with_min_df.select(
        src_node.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("neighbour", "node")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("links")
    )
    return degrees_df.filter(
        (F.col("points_down") == 1) & (F.col("links") > 1)
    ).isEmpty()
