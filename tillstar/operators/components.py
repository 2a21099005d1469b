"""Connected components of a graph given as an edge list.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and in practice a path of length n takes about log n
iterations. A node's neighbours are only aggregated and joined, never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.frames import join_skewed_to_aggregate
from tillstar.functions.columns import explode_rows
from tillstar.sources.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``lowest`` node in its component.

    The lowest node of a component has no output row. Edges with a null endpoint are ignored.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "lowest")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("target")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_to_aggregate(
        edges, _min_neighbours(edges, "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("target", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = join_skewed_to_aggregate(edges, _min_neighbours(edges, "high"), ["high"])
    source = F.when(F.col("low") == F.col("target"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(source.alias("high"), F.col("target").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        explode_rows(
            [
                {"node": F.col("high"), "down": True},
                {"node": F.col("low"), "down": False},
            ]
        )
    )
    not_converged = (F.max("down") & (F.count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()
