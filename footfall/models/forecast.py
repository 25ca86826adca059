"""Seasonal forecast of hourly traffic per country.

    forecast = the country's mean daily events  x  hour-of-day share  x  day-of-week factor

Estimates for low-traffic countries are noisy, so both seasonal components use shrinkage: the hourly shares are
shrunk towards the global shares, and the weekday factors towards 1.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal, start_of_day
from footfall.reports.traffic import hourly_counts
from footfall.scratch import materialize

# Weight of the global hour-of-day prior, expressed as a pseudo-count of events per country.
_SEASONALITY_PRIOR_EVENTS = 500


def backtest_hourly_traffic(
    events: DataFrame, start: datetime, horizon: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Fit on the days before `start` and return the `forecast` and `actual` events for each hour of the `horizon`."""
    hourly_df = materialize(hourly_counts(events, "country"))
    forecasts = forecast_hours(hourly_df, start, horizon).join(
        hourly_df, ["country", "hour_start"], "left"
    )
    return forecasts.select(
        "country",
        "hour_start",
        F.coalesce("events", F.lit(0)).alias("actual"),
        "forecast",
    )


def forecast_hours(
    hourly_df: DataFrame, start: datetime, horizon: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Forecast each hour of the `horizon` from per-country `hourly_counts`, beginning at midnight of `start`'s day."""
    first_hour = timestamp_literal(start_of_day(start))
    history = hourly_df.filter(F.col("hour_start") < first_hour).withColumn(
        "age", F.datediff(first_hour, "hour_start")
    )
    num_days = history.agg(F.max("age")).first()[0] or 1

    future = F.explode(
        F.sequence(
            first_hour,
            first_hour + horizon - timedelta(hours=1),
            F.expr("INTERVAL 1 HOUR"),
        )
    )
    # The day n days ahead has the same weekday as the historical days of age -n, modulo 7.
    weekday = F.pmod(F.datediff(first_hour, "hour_start"), F.lit(7))
    day_total = F.coalesce(F.try_element_at("weekday_events", weekday), "daily_events")
    return (
        _fit_daily_seasonality(history)
        .join(_fit_weekly_seasonality(history, num_days), "country")
        .withColumn("hour_start", future)
        .select(
            "country",
            "hour_start",
            (day_total * F.get("hour_shares", F.hour("hour_start"))).alias("forecast"),
        )
    )


def _fit_daily_seasonality(history: DataFrame) -> DataFrame:
    """Return `hour_shares` per country: the share of daily events in each of the 24 hours."""
    by_hour = F.expr(
        f"array({', '.join(f'sum(if(hour = {hour}, events, 0))' for hour in range(24))})"
    )
    totals = F.struct(by_hour.alias("by_hour"), F.sum("events").alias("events"))
    history = history.withColumn("hour", F.hour("hour_start"))
    shares = F.zip_with(
        "own.by_hour",
        "overall.by_hour",
        lambda country_count, global_count: (
            country_count
            + _SEASONALITY_PRIOR_EVENTS * global_count / F.col("overall.events")
        )
        / (F.col("own.events") + _SEASONALITY_PRIOR_EVENTS),
    )
    return (
        history.groupBy("country")
        .agg(totals.alias("own"))
        .withColumn("overall", history.agg(totals).scalar())
        .select("country", shares.alias("hour_shares"))
    )


def _fit_weekly_seasonality(history: DataFrame, num_days: int) -> DataFrame:
    """Return each country's mean `daily_events` and `weekday_events`, a map from age modulo 7 to expected events.

    Weekday means are shrunk towards the daily mean by the share of their variance that day-to-day noise explains
    (a James-Stein estimate), so a one-off spike such as a sale is not mistaken for weekly seasonality.
    """
    all_ages = F.explode(F.sequence(F.lit(1), F.lit(num_days)))
    zero_counts = (
        history.select("country").distinct().select("country", all_ages, F.lit(0))
    )
    weekday_stats = (
        history.select("country", "age", "events")
        .union(zero_counts)
        .groupBy("country", "age")
        .agg(F.sum("events").alias("events"))
        .groupBy("country", (F.col("age") % 7).alias("weekday"))
        .agg(
            F.sum("events").alias("total"),
            F.avg("events").alias("mean"),
            (F.var_samp("events") / F.count("*")).alias("noise"),
        )
    )
    window = Window.partitionBy("country")
    weight = F.greatest(
        1 - F.try_divide(F.avg("noise").over(window), F.var_samp("mean").over(window)),
        F.lit(0.0),
    )
    daily_events = F.sum("total").over(window) / num_days
    expected = weight * F.col("mean") + (1 - weight) * daily_events
    return (
        weekday_stats.withColumns({"daily_events": daily_events, "expected": expected})
        .groupBy("country", "daily_events")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "expected"))).alias(
                "weekday_events"
            )
        )
    )
