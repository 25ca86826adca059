"""Totals per minute and event type, computed from raw events or from the rollup's partial aggregates.

In this module, `revenue` is the sum of `price` for any event type, so cart addition rows also have revenue.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import count_sum, money_sum
from footfall.functions.times import timestamp_literal
from footfall.sources.warehouse import filter_events_since

MINUTE_KEY = ["minute", "event_type"]


def aggregate_by_minute(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per minute and event type."""
    minute = F.date_trunc("minute", "event_time").alias("minute")
    return events.groupBy(minute, "event_type").agg(
        F.count("*").alias("events"), money_sum("price").alias("revenue")
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per minute and event type."""
    return partials.groupBy(MINUTE_KEY).agg(
        F.sum("events").alias("events"), money_sum("revenue").alias("revenue")
    )


def latest_minute_totals(totals: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest `count` rows for the dashboard, ordered by descending event count within each minute."""
    return totals.orderBy(F.desc("minute"), F.desc("events"), "event_type").limit(count)


def daily_coverage(events: DataFrame, partials: DataFrame) -> DataFrame:
    """Compare the rollup totals with the raw events still retained, per day and event type."""
    rollup = partials.select(
        F.to_date("minute").alias("event_day"), "event_type", "events", "revenue"
    )
    retained = events.select(
        F.to_date("event_time").alias("event_day"), "event_type", "price"
    )
    return (
        rollup.unionByName(retained, allowMissingColumns=True)
        .groupBy("event_day", "event_type")
        .agg(
            count_sum("events").alias("rollup_events"),
            money_sum("revenue").alias("rollup_revenue"),
            F.count("price").alias("kept_events"),
            money_sum("price").alias("kept_revenue"),
        )
    )


def find_drift(
    events: DataFrame, partials: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return keys where the rollup and raw events differ from minute `since` on, with both totals and a `status`.

    The status is "missing" if the key is absent from the rollup, "orphan" if it is absent from the events,
    "over" or "under" if the rollup count is too high or too low, and "revenue" if only the revenue differs.
    """
    if since:
        events = filter_events_since(events, since)
        partials = partials.filter(F.col("minute") >= timestamp_literal(since))
    raw = aggregate_by_minute(events).toDF(*MINUTE_KEY, "raw_events", "raw_revenue")
    rollup = merge_partial_aggregates(partials).toDF(
        *MINUTE_KEY, "rollup_events", "rollup_revenue"
    )
    status = (
        F.when(F.isnull("rollup_events"), "missing")
        .when(F.isnull("raw_events"), "orphan")
        .when(F.col("rollup_events") > F.col("raw_events"), "over")
        .when(F.col("rollup_events") < F.col("raw_events"), "under")
        .when(F.col("rollup_revenue") != F.col("raw_revenue"), "revenue")
    )
    return (
        raw.join(rollup, MINUTE_KEY, "full")
        .withColumn("status", status)
        .filter(F.isnotnull("status"))
    )
