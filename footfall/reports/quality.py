"""Data quality checks and arrival delay reports for stored events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.measures import is_cart, is_purchase
from footfall.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    WEEK_SECONDS,
    seconds_between,
)

# Exclusive upper bounds in seconds. A delay is assigned to the first matching bucket.
DELAY_BUCKETS = {
    "early": 0,
    "under_minute": MINUTE_SECONDS,
    "under_hour": HOUR_SECONDS,
    "under_day": DAY_SECONDS,
    "under_week": WEEK_SECONDS,
}

_SESSION_CONSTANT_COLUMNS = ("user_id", "referrer", "device", "browser", "country")


def arrival_delay_profile(events: DataFrame) -> DataFrame:
    """Bucket each day's events by the delay between event time and ingestion time. Requires `inserted_at`."""
    delay = F.col("delay")
    bucket = F.coalesce(
        *[F.when(delay < limit, name) for name, limit in DELAY_BUCKETS.items()],
        F.lit("later")
    )
    return (
        events.withColumn("delay", seconds_between("event_time", "inserted_at"))
        .groupBy(F.to_date("event_time").alias("event_day"), bucket.alias("delay_band"))
        .agg(F.count("*").alias("events"), F.max(delay).alias("max_delay_seconds"))
        .withColumn(
            "share_of_day",
            F.col("events") / F.sum("events").over(Window.partitionBy("event_day")),
        )
    )


def event_quality_report(events: DataFrame) -> DataFrame:
    """Return checked and failed counts for six ID, session, type, price and time checks. Requires `inserted_at`."""
    requires_price = is_cart() | is_purchase()
    has_multiple_rows = F.col("count") > 1
    event_id_counts = events.groupBy("event_id").count()
    session_variants = (
        events.select("session_id", *_SESSION_CONSTANT_COLUMNS)
        .distinct()
        .groupBy("session_id")
        .count()
    )
    row_checks = _count_check_failures(
        events,
        unknown_type=~F.col("event_type").isin(*schema.KNOWN_EVENT_TYPES),
        missing_price=requires_price & (F.col("price") <= 0),
        stray_price=~requires_price & (F.col("price") != 0),
        future_time=F.col("event_time") > F.col("inserted_at"),
    )
    return (
        _count_check_failures(event_id_counts, repeated_event_id=has_multiple_rows)
        .union(
            _count_check_failures(session_variants, unstable_session=has_multiple_rows)
        )
        .union(row_checks)
    )


def _count_check_failures(df: DataFrame, **conditions: Column) -> DataFrame:
    failure_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts = df.agg(F.count("*").alias("checked"), *failure_counts)
    return counts.unpivot("checked", list(conditions), "check_name", "failed").select(
        "check_name", "checked", "failed"
    )
