"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authpulse.scaling.joins import join_summary
from authpulse.scaling.scratch import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    The input is an edge list with two integer columns. Null endpoints, self-loops and duplicate edges are ignored.
    The number of iterations is polylogarithmic in the size of the largest component, and the edge count never grows.
    Each iteration is materialized to the shared scratch directory.
    """
    valid_edges_df = input_edges_df.toDF("one", "other").filter(
        F.col("one") != F.col("other")
    )
    directed_edges_df = valid_edges_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges_df = materialize(directed_edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    The join is salted because high-degree roots cause skew.
    """
    joined_df = join_summary(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join_summary(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    child_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        child_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees_df.filter("hangs = 1 AND edges > 1").count() == 0
