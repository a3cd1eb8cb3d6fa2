"""Connected components using alternating large-star and small-star iterations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the longest path. Each neighbourhood's
minimum node is computed with an aggregation and a join, so no task holds a full neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from assaylake.operators.joins import skew_aware_join
from assaylake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map undirected edges (`node`, `neighbour`) to (`node`, `root`), where `root` is the component's minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    parent_edges = materialize(
        edges.filter(col("node") != col("neighbour"))
        .select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_aware_join(edges, grandparents, ["parent"]).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that one."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        skew_aware_join(edges, _min_parents(edges), ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with exactly one parent or a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("as_child").alias("parents"), count("*").alias("links")
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).isEmpty()
