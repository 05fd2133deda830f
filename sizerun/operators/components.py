"""Compute connected components in a number of iterations logarithmic in the path length.

Follows the alternating large-star and small-star steps of Kiveris et al., "Connected components
in MapReduce and beyond". No step collects an adjacency list, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sizerun.operators.joins import lookup_join
from sizerun.sources.workspace import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its component.

    `input_edges` must have the columns `left_id` and `right_id`.
    """
    edges = materialize(
        input_edges.select(
            F.greatest("left_id", "right_id").alias("node"),
            F.least("left_id", "right_id").alias("root"),
        )
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges))
        release(edges)
        edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("all"), F.sum("is_upper").alias("lower")
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("all") > 1)).isEmpty()
