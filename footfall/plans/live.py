"""Plans that replay the exported events through a streaming materialized view and return its final state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.audience import USER_LATEST_SQL, USER_VISITS_SQL
from footfall.plans.rollup import RAW_MINUTE_TOTALS_SQL
from footfall.plans.sessions import SESSION_FUNNEL_LEVELS_SQL
from footfall.plans.snapshot import (
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_warehouse,
)
from footfall.reports.traffic import daily_totals
from footfall.sources.dataset import Dataset
from footfall.streaming import journeys, views


def maintain_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the totals per minute and event type on every insert, including late events."""
    return _replay_and_read_view(
        views.MinuteTotals(create_temp_warehouse(spark)), spark, data_dir
    )


MAINTAIN_MINUTE_ROLLUP_SQL = RAW_MINUTE_TOTALS_SQL


def stream_user_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each user's latest page, device and event count."""
    return _replay_and_read_view(
        views.UserLatest(create_temp_warehouse(spark)), spark, data_dir
    )


STREAM_USER_LATEST_SQL = USER_LATEST_SQL


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain revenue per country over a one-hour window that slides every 15 minutes."""
    return _replay_and_read_view(
        views.SlidingRevenue(create_temp_warehouse(spark)), spark, data_dir
    )


STREAM_SLIDING_REVENUE_SQL = """
SELECT window_start, country, count(*) AS purchases, sum(price)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           country, price
    FROM web_events WHERE event_type = 'purchase'
)
GROUP BY ALL
"""


def stream_hourly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain approximate distinct user and session counts per hour."""
    return _replay_and_read_view(
        views.HourlyUniques(create_temp_warehouse(spark)), spark, data_dir
    )


def stream_dedupe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the stream, then compute totals per day and event type."""
    return daily_totals(
        _replay_and_read_view(
            views.DeduplicatedEvents(create_temp_warehouse(spark)), spark, data_dir
        )
    )


STREAM_DEDUPE_TOTALS_SQL = """
SELECT event_time::DATE AS event_day, event_type, count(*) AS events, sum(price)::DECIMAL(18, 2) AS price_total
FROM (SELECT DISTINCT * EXCLUDE (inserted_at) FROM web_events) GROUP BY ALL
"""


def stream_traffic_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Flag hourly traffic spikes and drops relative to the same hour's average over the previous seven days."""
    return _replay_and_read_view(
        views.TrafficAlerts(create_temp_warehouse(spark), clock=lambda: as_of),
        spark,
        data_dir,
    )


STREAM_TRAFFIC_ALERTS_SQL = f"""
WITH counted AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS n FROM web_events GROUP BY ALL),
judged AS (
    SELECT unnest(range(min(hour) + INTERVAL 168 HOUR, {SNAPSHOT_TIME_LITERAL}::TIMESTAMPTZ, INTERVAL 1 HOUR))
               AS hour_start
    FROM counted
), compared AS (
    SELECT hour_start, coalesce((SELECT n FROM counted WHERE hour = hour_start), 0) AS events,
           (SELECT sum(n) / 7 FROM counted WHERE (epoch(hour_start) - epoch(hour)) / 86400 IN (1, 2, 3, 4, 5, 6, 7))
               AS baseline
    FROM judged
)
SELECT *, if(events > baseline, 'spike', 'drop') AS alert
FROM compared WHERE events >= 1.5 * baseline OR events <= 0.5 * baseline
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each user's events into visits using a 30-minute inactivity gap."""
    return _replay_and_read_view(
        journeys.UserVisits(create_temp_warehouse(spark)), spark, data_dir
    )


STREAM_USER_VISITS_SQL = USER_VISITS_SQL


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally match each purchase to its session's latest add-to-cart event to track checkout time."""
    return _replay_and_read_view(
        journeys.CheckoutWaits(create_temp_warehouse(spark)), spark, data_dir
    )


STREAM_CART_TO_PURCHASE_SQL = """
SELECT session_id, purchase.event_id, purchase.event_time AS purchased_at, max(cart.event_time) AS carted_at,
       (epoch_us(purchased_at) - epoch_us(carted_at)) // 1000 AS wait_ms
FROM web_events AS purchase JOIN web_events AS cart USING (session_id)
WHERE purchase.event_type = 'purchase' AND cart.event_type = 'add_to_cart'
  AND epoch_us(purchase.event_time) - epoch_us(cart.event_time) BETWEEN 0 AND 3600000000
GROUP BY session_id, purchase.event_id, purchase.event_time
"""


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the daily view, cart and purchase funnel, handling out-of-order events."""
    return _replay_and_read_view(
        journeys.DailyFunnel(create_temp_warehouse(spark)), spark, data_dir
    )


STREAM_SESSION_FUNNEL_SQL = f"""
SELECT start_day, level_hour AS level, count(*) AS sessions
FROM (SELECT session_id, min(event_time)::DATE AS start_day FROM web_events GROUP BY session_id)
JOIN ({SESSION_FUNNEL_LEVELS_SQL}) USING (session_id) GROUP BY ALL
"""


def _replay_and_read_view(
    view: views.MaterializedView, spark: SparkSession, data_dir: str
) -> DataFrame:
    view.follow(Dataset(spark, data_dir).event_stream()).awaitTermination()
    return view.read()
