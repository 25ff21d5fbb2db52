"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, and both aggregate before shuffling, so components can be
arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from custlens.llm.frames import with_group_aggregates
from custlens.plans.lineage import store


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the (node, other) edges to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    edges_df = store(edges_df.filter("node != other").select(*endpoints).distinct())
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "root")


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(edges_df), ["node"], "other", least=F.min("other")
    )
    return neighbours_df.filter("other > node").select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "other", least=F.min("other")
    )
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return neighbours_df.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrise_edges(edges_df).groupBy("node")
    degrees_df = edges_by_node.agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return degrees_df.filter("least < node AND degree > 1").isEmpty()
