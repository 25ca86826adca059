"""Plans for the revenue and conversion reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.snapshot import (
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_events_table,
)
from footfall.reports import conversion, revenue
from footfall.sources.dataset import Dataset


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase revenue and count per country."""
    return revenue.revenue_by_country(Dataset(spark, data_dir).events())


REVENUE_BY_COUNTRY_SQL = """
SELECT country, sum(price)::DECIMAL(18, 2) AS revenue, count(*) AS purchases
FROM web_events WHERE event_type = 'purchase' GROUP BY country
"""


def scan_recent_purchases(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Read the last two weeks of paid purchases from the events table, using partition pruning on month."""
    return revenue.recent_purchases(
        create_temp_events_table(spark, data_dir).read(), as_of
    )


SCAN_RECENT_PURCHASES_SQL = f"""
SELECT event_id, event_time, user_id, country, url, price, event_time::DATE AS event_day,
       strftime(event_time, '%Y%m')::INTEGER AS event_month,
       date_trunc('second', event_time) + INTERVAL 90 DAY AS expires_at
FROM web_events
WHERE event_type = 'purchase' AND price > 0 AND event_time >= {SNAPSHOT_TIME_LITERAL} - INTERVAL 14 DAY
"""


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by hour of day and flag the hours with the most and the fewest."""
    return revenue.purchases_by_hour(Dataset(spark, data_dir).events())


PURCHASES_BY_HOUR_SQL = """
WITH hours AS (
    SELECT h::INTEGER AS hour_of_day,
           (SELECT count(*) FROM web_events WHERE event_type = 'purchase' AND hour(event_time) = h) AS purchases
    FROM range(24) AS day(h)
)
SELECT *, purchases = max(purchases) OVER () AS is_best, purchases = min(purchases) OVER () AS is_worst FROM hours
"""


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of price per event type."""
    return revenue.price_quantiles(Dataset(spark, data_dir).events())


def price_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of price per event type."""
    return revenue.price_quantiles_exact(Dataset(spark, data_dir).events())


PRICE_QUANTILES_EXACT_SQL = """
SELECT event_type, count(*) AS n, quantile_cont(price::DOUBLE, 0.5) AS p50,
       quantile_cont(price::DOUBLE, 0.9) AS p90, quantile_cont(price::DOUBLE, 0.99) AS p99
FROM web_events WHERE price > 0 GROUP BY event_type
"""

_RANKED_USERS = """
SELECT *, row_number() OVER (ORDER BY spent DESC) AS place, count(*) OVER () AS everyone
FROM (
    SELECT coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS spent, bool_or(event_type = 'purchase') AS bought
    FROM web_events GROUP BY user_id
)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of revenue from the top 1% of users."""
    return revenue.revenue_concentration(Dataset(spark, data_dir).events())


REVENUE_CONCENTRATION_SQL = f"""
SELECT count(*) AS users, count(*) FILTER (bought) AS buyers, coalesce(sum(spent), 0)::DECIMAL(18, 2) AS revenue,
       ceil(count(*) / 100)::BIGINT AS top_users,
       coalesce(sum(spent) FILTER (place <= ceil(everyone / 100)), 0)::DECIMAL(18, 2) AS top_revenue,
       top_revenue::DOUBLE / nullif(revenue, 0)::DOUBLE AS top_share
FROM ({_RANKED_USERS})
"""


def revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of revenue by user percentile."""
    return revenue.revenue_curve(Dataset(spark, data_dir).events())


REVENUE_CURVE_SQL = f"""
WITH ranked AS ({_RANKED_USERS})
SELECT p::INTEGER AS user_percentile, count(place) AS users,
       coalesce(sum(spent), 0)::DECIMAL(18, 2) AS cumulative_revenue,
       sum(spent)::DOUBLE / nullif((SELECT sum(spent) FROM ranked), 0)::DOUBLE AS cumulative_share
FROM range(1, 101) AS percentiles(p) LEFT JOIN ranked ON place <= ceil(p * everyone / 100)
GROUP BY p
"""

_CONVERSION_COLUMNS = """
count(*) FILTER (event_type = 'page_view') AS page_views, count(*) FILTER (event_type = 'purchase') AS purchases,
purchases / nullif(page_views, 0) AS conversion
"""


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's conversion rate and its gap to the highest rate, and flag the lowest."""
    return conversion.conversion_by_device(Dataset(spark, data_dir).events())


CONVERSION_BY_DEVICE_SQL = f"""
SELECT *, max(conversion) OVER () - conversion AS gap_to_best,
       coalesce(conversion = min(conversion) OVER (), false) AS is_weakest
FROM (SELECT device, {_CONVERSION_COLUMNS} FROM web_events GROUP BY device)
"""


def channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the acquisition channels by conversion rate."""
    return conversion.channel_ranking(Dataset(spark, data_dir).events())


CHANNEL_RANKING_SQL = f"""
SELECT referrer, if(referrer = '', 'direct', referrer) AS channel, page_views, purchases, conversion,
       CASE WHEN conversion IS NOT NULL THEN rank() OVER (ORDER BY conversion DESC NULLS LAST) END AS conversion_rank
FROM (SELECT referrer, {_CONVERSION_COLUMNS} FROM web_events GROUP BY referrer)
"""


def conversion_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of device, channel and country on conversion rate."""
    return conversion.conversion_factors(Dataset(spark, data_dir).events())


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last non-direct channel within a 7-day lookback window."""
    return conversion.purchase_attribution(Dataset(spark, data_dir).events())


PURCHASE_ATTRIBUTION_SQL = """
WITH touches AS (SELECT user_id, event_time, max(referrer) AS channel FROM web_events WHERE referrer <> '' GROUP BY ALL)
SELECT if(touch.event_time >= purchase.event_time - INTERVAL 7 DAY, channel, '') AS referrer,
       count(*) AS purchases, sum(price)::DECIMAL(18, 2) AS revenue
FROM (SELECT user_id, event_time, price FROM web_events WHERE event_type = 'purchase') AS purchase
ASOF LEFT JOIN touches AS touch ON touch.user_id = purchase.user_id AND touch.event_time <= purchase.event_time
GROUP BY ALL
"""


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the drop in conversion probability without that channel."""
    return conversion.channel_removal_effect(Dataset(spark, data_dir).events())
