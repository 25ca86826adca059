"""K-means clustering from a given initial assignment.

MLlib's KMeans chooses its own initial centroids. Starting from a meaningful assignment makes the result
reproducible, and the within-cluster variance can only decrease from that baseline.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import LimitError
from footfall.operators.skew import collect_bounded
from footfall.scratch import cached

_NO_CLUSTER = -1
_MAX_CLUSTERS = 100
_MAX_ITERATIONS = 500


def refine_clusters(
    points: DataFrame, features: Sequence[str], cluster_col: str, tolerance: float
) -> DataFrame:
    """Run k-means from the assignment in `cluster_col` until it converges.

    `tolerance` is the fraction of points that may remain closer to another cluster's centroid. Each iteration is
    one aggregation over the cached features. Identical points end up in the same cluster.
    """
    with cached(points.select(*features, cluster_col)) as features_df:
        centroids, _ = _compute_cluster_stats(
            features_df, features, F.col(cluster_col), F.col(cluster_col)
        )
        if not centroids:
            return points
        assignment = F.lit(_NO_CLUSTER)
        for _ in range(_MAX_ITERATIONS):
            next_assignment = _nearest_cluster(features, centroids)
            centroids, reassigned_fraction = _compute_cluster_stats(
                features_df, features, next_assignment, assignment
            )
            if reassigned_fraction <= tolerance:
                return points.withColumn(cluster_col, assignment)
            assignment = next_assignment
    raise LimitError("The clusters did not settle.")


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> tuple[dict[int, list[float]], float]:
    """Return the cluster centroids and the fraction of points whose cluster differs from `prev_assignment`."""
    stats_df = points.groupBy(assignment.alias("_cluster")).agg(
        F.array([F.avg(feature) for feature in features]).alias("mean"),
        F.count("*").alias("points"),
        F.count_if(assignment != prev_assignment).alias("moved"),
    )
    clusters = collect_bounded(stats_df, _MAX_CLUSTERS, "clusters")
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        sum(row.points for row in clusters), 1
    )
    return {row["_cluster"]: row.mean for row in clusters}, reassigned_fraction


def _nearest_cluster(
    features: Sequence[str], centroids: Mapping[int, Sequence[float]]
) -> Column:
    cluster_ids = sorted(centroids)
    distances = ", ".join(
        " + ".join(
            f"pow(`{feature}` - {mean!r}D, 2)"
            for feature, mean in zip(features, centroids[cluster_id])
        )
        for cluster_id in cluster_ids
    )
    nearest_position = F.expr(
        f"int(array_position(array({distances}), array_min(array({distances}))))"
    )
    return F.element_at(F.lit(cluster_ids), nearest_position)
