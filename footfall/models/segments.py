"""User segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import is_purchase, purchase_revenue
from footfall.functions.times import timestamp_literal
from footfall.operators.clustering import refine_clusters
from footfall.operators.timeline import Timeline, row_number, total
from footfall.scratch import materialize

_FEATURE_COLUMNS = ("sessions", "purchases", "revenue", "idle_days")
_MAX_MISASSIGNED_FRACTION = 0.01


def user_segments(events: DataFrame, as_of: datetime, segments: int = 5) -> DataFrame:
    """Return each user's sessions, purchases, revenue and idle days, with a zero-based `segment`.

    The features are long-tailed, so they are log-transformed and standardised. K-means is initialised with
    equal-sized revenue buckets, the usual manual segmentation, and can only improve on that baseline.
    """
    users = materialize(
        events.groupBy("user_id").agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(is_purchase()).alias("purchases"),
            purchase_revenue().alias("revenue"),
            F.datediff(timestamp_literal(as_of), F.max("event_time")).alias(
                "idle_days"
            ),
        )
    )
    features = _standardised_log_features(users)
    ranked = (
        Timeline.of(users, [], ["revenue", "user_id"])
        .add(rank=row_number(), everyone=total(F.lit(1)))
        .rows
    )
    revenue_bucket = F.expr(f"int((rank - 1) * {segments} div everyone)")
    points = materialize(ranked.withColumns({**features, "segment": revenue_bucket}))
    return refine_clusters(
        points, list(features), "segment", _MAX_MISASSIGNED_FRACTION
    ).select(*users.columns, "segment")


def _standardised_log_features(users: DataFrame) -> dict[str, Column]:
    """Return each feature log-transformed and scaled to mean 0 and variance 1; constant features become 0."""
    log_features = {
        f"scaled_{name}": F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURE_COLUMNS
    }
    moments = users.agg(
        *[
            F.array(F.avg(feature), F.stddev_pop(feature))
            for feature in log_features.values()
        ]
    ).first()
    return {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(log_features.items(), moments)
    }
