"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import with_group_totals
from footfall.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its component. Root nodes are omitted."""
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = _checkpoint_distinct_edges(oriented_edges)
    while not _is_star_forest(edges):
        edges = _checkpoint_distinct_edges(
            _small_star(_checkpoint_distinct_edges(_large_star(edges)))
        )
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return neighbours.filter(F.col("other") > F.col("node")).select(
        "other", F.least("node", "smallest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).select(
        F.explode(F.array("node", "other")), "smallest"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, "node", ["other"], smallest=(F.min, "other"))


def _checkpoint_distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges from a `node` to a smaller `other`, drop self-loops and truncate the lineage."""
    return materialize(
        edges.toDF("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.sum("points_down").alias("links_down")
    )
    return degrees.filter((F.col("links") > 1) & (F.col("links_down") > 0)).isEmpty()
