"""Connected components of a graph represented as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of
iterations scales with the logarithm of a component's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from hourloom.operators.lookup import join_summary
from hourloom.session import materialize, workspace


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    # The root of a large component is a hot key. It is only used as a join key on the streamed
    # side, where AQE can split it, and never as a grouping key that a single task must process.
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = join_summary(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = join_summary(edges_df, _find_min_neighbours(edges_df), ["high"])
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees_df.filter("is_leaf AND n > 1").isEmpty()


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest `node` in each node's connected component.

    `edges_df` must have the columns `a` and `b`. Nodes can be of any orderable Spark type.
    """
    oriented_edges_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with workspace(edges_df.sparkSession) as checkpoint:
        stars_df = checkpoint(oriented_edges_df.distinct())
        while not _is_star_forest(stars_df):
            stars_df = checkpoint(_small_star(_large_star(stars_df)))
        components_df = materialize(
            stars_df.selectExpr("high AS node", "low AS component")
        )
    return nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
