"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from riskloom.llm.skew import salted_join
from riskloom.workspace import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components from ``(node, root)`` edges, where ``node > root``.

    The result maps each node to the smallest node in its component, which has no row of its own.
    The edge count never grows, and a path of n nodes converges in about log2(n) iterations.
    """
    edges_df = materialise(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    )
    joined_df = salted_join(edges_df, min_neighbours_df, ["root"], "node", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges_df, min_neighbours_df, ["node"], "root")
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node must have degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, links_down)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        (bool_or("links_down") & (count("*") > 1)).alias("unsettled")
    )
    return node_status_df.filter("unsettled").count() == 0
