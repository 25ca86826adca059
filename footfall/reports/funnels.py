"""Reports on the page view, cart and purchase funnel, including session drop-off."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import is_cart, is_purchase, is_view, money_sum
from footfall.functions.times import DAY_SECONDS, HOUR_SECONDS, timestamp_literal
from footfall.operators.as_of import as_of_join
from footfall.operators.funnel import min_step_durations, window_funnel
from footfall.operators.ranks import exact_quantiles
from footfall.reports.sessions import first_event

STAGES = ("viewed", "carted", "purchased")


def funnel_levels(events: DataFrame, windows: Mapping[str, int]) -> DataFrame:
    """Return each session's funnel level per named window: 0 no view, 1 viewed, 2 then carted, 3 then purchased."""
    return window_funnel(events, "session_id", "event_time", _steps(), windows)


def stage_reach(events: DataFrame) -> DataFrame:
    """Count the sessions that reached each stage, ignoring event order and timing."""
    stage_flags = [
        F.bool_or(condition).alias(stage) for stage, condition in zip(STAGES, _steps())
    ]
    return (
        events.groupBy("session_id")
        .agg(*stage_flags)
        .agg(*[F.count_if(stage).alias(stage) for stage in STAGES])
    )


def session_funnel_levels(events: DataFrame) -> DataFrame:
    """Return each session's funnel level for one-hour and one-day windows."""
    return funnel_levels(events, {"level_hour": HOUR_SECONDS, "level_day": DAY_SECONDS})


def funnel_distribution(
    events: DataFrame, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return the number and percentage of sessions that end at each funnel level."""
    levels = (
        funnel_levels(events, {"level": window_seconds})
        .groupBy("level")
        .agg(F.count("*").alias("sessions"))
    )
    percent = (F.col("sessions") * 100).cast("decimal(19,0)") / F.sum("sessions").over(
        Window.partitionBy()
    )
    return levels.withColumn("pct_of_sessions", percent.cast("decimal(4,1)")).orderBy(
        "level"
    )


def funnel_by_segment(
    events: DataFrame, window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Count the sessions that reach at least each stage, grouped by the device and referrer of their first event."""
    segments = events.groupBy("session_id").agg(
        first_event(through="device").alias("first")
    )
    stage_counts = [
        F.count_if(F.col("level") >= level).alias(stage)
        for level, stage in enumerate(STAGES, start=1)
    ]
    return (
        segments.select("session_id", "first.device", "first.referrer")
        .join(
            funnel_levels(_filter_funnel_events(events), {"level": window_seconds}),
            "session_id",
            "left",
        )
        .groupBy("device", "referrer")
        .agg(F.count("*").alias("sessions"), *stage_counts)
        .withColumn("completion", F.try_divide("purchased", "viewed"))
    )


def funnel_step_times(events: DataFrame) -> DataFrame:
    """Return quantiles of the seconds from a view to each later stage, using each session's fastest sequence.

    A funnel window of `p90_seconds` captures 90% of the sessions that ever reach the stage.
    """
    durations = min_step_durations(
        _filter_funnel_events(events), "session_id", "event_time", _steps()
    ).toDF("session_id", *STAGES)
    stage_durations = durations.unpivot([], list(STAGES[1:]), "stage", "seconds")
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return exact_quantiles(
        stage_durations, ["stage"], "seconds", quantiles
    ).withColumnRenamed("n", "sessions")


def abandoned_carts(
    events: DataFrame, as_of: datetime, timeout: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Summarise, per session, the cart additions not followed by a purchase within `timeout`.

    Additions that have not timed out by `as_of` may still convert and are excluded.
    """
    negated_time = -F.unix_seconds("event_time")
    carts = as_of_join(
        events,
        "session_id",
        negated_time,
        seeker=is_cart() & (F.col("event_time") < timestamp_literal(as_of - timeout)),
        candidate=is_purchase(),
        keep=["event_time", "price"],
    )
    is_converted = negated_time - F.col("matched_time") <= timeout.total_seconds()
    return (
        carts.filter(F.isnull("matched_time") | ~is_converted)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("carts"),
            money_sum("price").alias("cart_value"),
            F.max("event_time").alias("last_cart_at"),
        )
    )


def checkout_waits(
    events: DataFrame, max_wait: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each distinct purchase to its session's latest cart addition, if at most `max_wait` earlier."""
    event_micros = F.unix_micros("event_time")
    purchases = as_of_join(
        events,
        "session_id",
        event_micros,
        seeker=is_purchase(),
        candidate=is_cart(),
        keep=["event_id", "event_time"],
    )
    return (
        purchases.withColumn("wait_micros", event_micros - F.col("matched_time"))
        .filter(F.col("wait_micros") <= max_wait // timedelta(microseconds=1))
        .select(
            "session_id",
            "event_id",
            F.col("event_time").alias("purchased_at"),
            F.timestamp_micros("matched_time").alias("carted_at"),
            F.expr("wait_micros div 1000").alias("wait_ms"),
        )
        .distinct()
    )


def _steps() -> list[Column]:
    return [is_view(), is_cart(), is_purchase()]


def _filter_funnel_events(events: DataFrame) -> DataFrame:
    return events.filter(is_view() | is_cart() | is_purchase())
