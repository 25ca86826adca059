"""Sessionize user events into visits by inactivity gap, since producers' session ids can last for months.

A user's events in the same gap-sized time bucket always belong to one visit. They are pre-aggregated, so the window
that merges these partial visits processes at most one row per user and bucket, however active the user is.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import money_sum, purchase_revenue
from footfall.functions.times import period_index

VISIT_INACTIVITY_GAP = timedelta(minutes=30)


def user_visits(events: DataFrame, gap: timedelta = VISIT_INACTIVITY_GAP) -> DataFrame:
    """Return one row per visit. Inactivity of exactly `gap` does not end a visit."""
    partial_visits = with_merged_start(build_partial_visits(events, gap), gap)
    return merge_partial_visits(
        partial_visits.withColumn("visit_start", F.col("merged_start"))
    )


def build_partial_visits(
    events: DataFrame, gap: timedelta = VISIT_INACTIVITY_GAP
) -> DataFrame:
    """Aggregate events per user and time bucket into partial visits, with the same schema as complete visits."""
    return (
        events.groupBy(
            "user_id",
            period_index("event_time", int(gap.total_seconds())).alias("period"),
        )
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("events"),
            purchase_revenue().alias("revenue"),
        )
        .drop("period")
    )


def with_merged_start(
    partial_visits: DataFrame, gap: timedelta = VISIT_INACTIVITY_GAP
) -> DataFrame:
    """Add `merged_start`, the start time of the visit that each partial or previously computed visit belongs to."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_visit_start = F.when(
        F.coalesce(F.col("visit_start") > previous_max_end + gap, F.lit(True)),
        F.col("visit_start"),
    )
    forward_filled_start = F.max("merged_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partial_visits.withColumn("merged_start", new_visit_start).withColumn(
        "merged_start", forward_filled_start
    )


def merge_partial_visits(partial_visits: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial visits that share the same user, `visit_start` and any `extra_keys`."""
    return partial_visits.groupBy("user_id", "visit_start", *extra_keys).agg(
        F.max("visit_end").alias("visit_end"),
        F.sum("events").alias("events"),
        money_sum("revenue").alias("revenue"),
    )
