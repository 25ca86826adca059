"""Reports on traffic volume, trends over time and anomalies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import (
    conversion_rate,
    count_sum,
    is_purchase,
    money_sum,
    view_and_purchase_counts,
)
from footfall.functions.text import format_quantity
from footfall.functions.times import timestamp_literal, seconds_between, start_of_day
from footfall.operators import sketches
from footfall.operators.gap_fill import fill_gaps
from footfall.scratch import materialize
from footfall.sources.warehouse import filter_events_before, filter_events_since

# Daily anomaly thresholds, as multiples of the daily median.
HIGH_TRAFFIC_RATIO = 1.5
HIGH_CONVERSION_RATIO = 1.15

# Hourly alert thresholds, as multiples of the mean for the same hour on the preceding days.
SPIKE_RATIO = 1.5
DROP_RATIO = 0.5
BASELINE_DAYS = 7

SEGMENT_DIMENSIONS = ("device", "referrer", "country")


def ingestion_check(events: DataFrame) -> DataFrame:
    """Return the row count and latest event time, to confirm that data is arriving."""
    return events.agg(
        F.count("*").alias("total_rows"), F.max("event_time").alias("latest_event")
    )


def ingestion_lag(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return a formatted row count and the lag in seconds between the latest event and `as_of`."""
    return ingestion_check(events).select(
        format_quantity(F.col("total_rows")).alias("total_rows"),
        "latest_event",
        seconds_between("latest_event", timestamp_literal(as_of)).alias(
            "seconds_behind"
        ),
    )


def recent_events(events: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` most recent events."""
    detail_columns = ("event_type", "user_id", "country", "url", "price")
    newest_first = [
        F.desc(name) for name in ("event_time", "event_id", *detail_columns)
    ]
    return (
        events.orderBy(newest_first).select("event_time", *detail_columns).limit(count)
    )


def event_mix(events: DataFrame) -> DataFrame:
    """Count events by type, most frequent first."""
    return (
        events.groupBy("event_type")
        .agg(F.count("*").alias("events"))
        .orderBy(F.desc("events"), "event_type")
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Return the event count and total price per day and type, as control totals for a load."""
    return events.groupBy(F.to_date("event_time").alias("event_day"), "event_type").agg(
        F.count("*").alias("events"), money_sum("price").alias("price_total")
    )


def top_values(
    events: DataFrame, pages: int = 5, referrers: int = 5, countries: int = 3
) -> DataFrame:
    """Estimate the most frequent pages, referrers and countries in a single scan."""
    limits_by_column = {"url": pages, "referrer": referrers, "country": countries}
    return sketches.approx_top_values(events, limits_by_column).withColumnRenamed(
        "est_rows", "est_events"
    )


def segment_subtotals(events: DataFrame) -> DataFrame:
    """Count events by country and device (level 0), by country (level 1) and in total (level 3)."""
    return (
        events.groupBy("country", "device")
        .count()
        .rollup("country", "device")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("count").alias("events"),
        )
        .orderBy("country", "device")
    )


def events_per_minute(
    events: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count recent events per minute, omitting minutes with no events."""
    return (
        _count_by_minute_since(events, as_of - lookback)
        .drop("purchases")
        .orderBy("minute")
    )


def gap_filled_minutes(
    events: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count recent events and purchases per minute, zero-filling gaps between the first and last active minute."""
    return fill_gaps(
        _count_by_minute_since(events, as_of - lookback),
        "minute",
        F.expr("INTERVAL 1 MINUTE"),
    ).orderBy("minute")


def daily_anomalies(
    events: DataFrame,
    as_of: datetime,
    traffic_threshold: float = HIGH_TRAFFIC_RATIO,
    conversion_threshold: float = HIGH_CONVERSION_RATIO,
) -> DataFrame:
    """Compare each complete day with the daily medians and classify it as volume, conversion, both or normal."""
    daily_metrics = (
        _filter_complete_days(events, as_of)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("visitors"),
            *view_and_purchase_counts()
        )
        .select(
            "event_day", "events", "visitors", conversion_rate().alias("conversion")
        )
    )
    # An unpartitioned window is safe here: one row per day fits in a single task.
    global_window = Window.partitionBy()
    is_high_traffic = F.col("traffic_ratio") >= traffic_threshold
    is_high_conversion = F.col("conversion_ratio") >= conversion_threshold
    verdict = (
        F.when(is_high_traffic & is_high_conversion, "both")
        .when(is_high_traffic, "volume")
        .when(is_high_conversion, "conversion")
        .otherwise("normal")
    )
    return daily_metrics.select(
        "*",
        F.try_divide("events", F.median("events").over(global_window)).alias(
            "traffic_ratio"
        ),
        F.try_divide("conversion", F.median("conversion").over(global_window)).alias(
            "conversion_ratio"
        ),
    ).withColumn("verdict", verdict)


def spike_day_breakdown(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each device, referrer and country on the busiest complete day with its average on the other days."""
    segment_counts = materialize(
        _filter_complete_days(events, as_of)
        .groupBy("event_day", *SEGMENT_DIMENSIONS)
        .agg(F.count("*").alias("events"), *view_and_purchase_counts())
    )
    daily_counts = segment_counts.groupBy("event_day").agg(
        F.sum("events").alias("events")
    )
    busiest_day = F.min_by("event_day", F.struct(-F.col("events"), "event_day"))
    spike_day, other_day_count = daily_counts.agg(busiest_day, F.count("*") - 1).first()

    spike_day = F.lit(spike_day).cast("date")
    count_columns = ("events", "page_views", "purchases")
    spike_totals = {
        name: count_sum(F.when(F.col("event_day") == spike_day, F.col(name)))
        for name in count_columns
    }
    baseline_totals = {
        name: count_sum(F.when(F.col("event_day") != spike_day, F.col(name)))
        for name in count_columns
    }
    return (
        segment_counts.unpivot(
            ["event_day", *count_columns],
            list(SEGMENT_DIMENSIONS),
            "dimension",
            "value",
        )
        .groupBy("dimension", "value")
        .agg(
            spike_day.alias("spike_day"),
            spike_totals["events"].alias("spike_events"),
            F.try_divide(baseline_totals["events"], F.lit(other_day_count)).alias(
                "usual_events"
            ),
            F.try_divide(spike_totals["purchases"], spike_totals["page_views"]).alias(
                "spike_conversion"
            ),
            F.try_divide(
                baseline_totals["purchases"], baseline_totals["page_views"]
            ).alias("usual_conversion"),
        )
    )


def hourly_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Count events per UTC hour and any additional grouping `keys`. Supports streaming DataFrames."""
    hour = F.date_trunc("hour", "event_time").alias("hour_start")
    return events.groupBy(*keys, hour).agg(F.count("*").alias("events"))


def traffic_alerts(hourly_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the complete hours in `hourly_counts` output that spike or drop against the same hour on prior days."""
    days_later = F.col("days_later")
    events = F.col("events")
    baseline = F.col("baseline")
    # Explode each hour into its own count and the following days' baselines, so hours with no events also get a row.
    with_baseline = (
        hourly_df.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
        )
        .groupBy(
            (F.col("hour_start") + F.make_dt_interval(days_later)).alias("hour_start")
        )
        .agg(
            count_sum(F.when(days_later == 0, events)).alias("events"),
            (F.sum(F.when(days_later > 0, events)) / BASELINE_DAYS).alias("baseline"),
        )
    )
    # An unpartitioned window is safe here: one row per hour fits in a single task.
    first_eligible_hour = F.min("hour_start").over(Window.partitionBy()) + timedelta(
        days=BASELINE_DAYS
    )
    is_eligible = F.col("hour_start").between(
        first_eligible_hour, timestamp_literal(as_of - timedelta(hours=1))
    )
    alert = F.when(events >= SPIKE_RATIO * baseline, "spike").when(
        events <= DROP_RATIO * baseline, "drop"
    )
    return with_baseline.withColumn("alert", F.when(is_eligible, alert)).filter(
        F.isnotnull("alert")
    )


def _count_by_minute_since(events: DataFrame, start: datetime) -> DataFrame:
    return (
        filter_events_since(events, start)
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
        .agg(F.count("*").alias("events"), F.count_if(is_purchase()).alias("purchases"))
    )


def _filter_complete_days(events: DataFrame, as_of: datetime) -> DataFrame:
    return filter_events_before(events, start_of_day(as_of)).withColumn(
        "event_day", F.to_date("event_time")
    )
