"""Plans for the traffic and KPI reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.snapshot import SNAPSHOT_TIME, SNAPSHOT_TIME_LITERAL
from footfall.reports import kpis, traffic
from footfall.sources.dataset import Dataset


def landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and latest event time to confirm that data is being ingested."""
    return traffic.ingestion_check(Dataset(spark, data_dir).events())


LANDING_CHECK_SQL = (
    "SELECT count(*) AS total_rows, max(event_time) AS latest_event FROM web_events"
)


def ingestion_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report a human-readable row count and the lag in seconds between the latest event and `as_of`."""
    return traffic.ingestion_lag(Dataset(spark, data_dir).events(), as_of)


INGESTION_LAG_SQL = f"""
WITH scaled AS (
    SELECT count(*) AS n, max(event_time) AS latest_event, least((length(count(*)::VARCHAR) - 1) // 3, 4) AS power
    FROM web_events
)
SELECT printf('%.2f', ((n * 200 // (1000 ** power)::BIGINT + 1) // 2) / 100)
           || ['', ' thousand', ' million', ' billion', ' trillion'][power + 1] AS total_rows,
       latest_event,
       epoch({SNAPSHOT_TIME_LITERAL})::BIGINT - floor(epoch(latest_event))::BIGINT AS seconds_behind
FROM scaled
"""


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent events."""
    return traffic.recent_events(Dataset(spark, data_dir).events())


RECENT_EVENTS_SQL = """
SELECT event_time, event_type, user_id, country, url, price
FROM web_events
ORDER BY event_time DESC, event_id DESC, event_type DESC, user_id DESC, country DESC, url DESC, price DESC
LIMIT 20
"""


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events of each type."""
    return traffic.event_mix(Dataset(spark, data_dir).events())


EVENT_MIX_SQL = (
    "SELECT event_type, count(*) AS events FROM web_events GROUP BY event_type"
)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top five pages, top five referrers and top three countries by frequency."""
    return traffic.top_values(Dataset(spark, data_dir).events())


def segment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by country and device, with subtotals and a grand total."""
    return traffic.segment_subtotals(Dataset(spark, data_dir).events())


SEGMENT_SUBTOTALS_SQL = """
SELECT country, device, grouping(country, device)::INTEGER AS grouping_level, count(*) AS events
FROM web_events GROUP BY ROLLUP (country, device) HAVING count(*) > 0
"""


def events_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count events per minute over the last hour."""
    return traffic.events_per_minute(Dataset(spark, data_dir).events(), as_of)


EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute, count(*) AS events
FROM web_events WHERE event_time >= {SNAPSHOT_TIME_LITERAL} - INTERVAL 1 HOUR GROUP BY ALL
"""


def gap_filled_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count events and purchases per minute over the last hour, filling gaps with zeros."""
    return traffic.gap_filled_minutes(Dataset(spark, data_dir).events(), as_of)


GAP_FILLED_MINUTES_SQL = f"""
WITH recent AS (
    SELECT date_trunc('minute', event_time) AS minute, event_type
    FROM web_events WHERE event_time >= {SNAPSHOT_TIME_LITERAL} - INTERVAL 1 HOUR
), minutes AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM recent)
SELECT minute, count(event_type) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
FROM minutes LEFT JOIN recent USING (minute) GROUP BY minute
"""


def daily_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Flag days with a spike in traffic, conversion rate or both, relative to the daily median."""
    return traffic.daily_anomalies(Dataset(spark, data_dir).events(), as_of)


DAILY_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT event_time::DATE AS event_day, count(*) AS events, count(DISTINCT user_id) AS visitors,
           count(*) FILTER (event_type = 'purchase')
               / nullif(count(*) FILTER (event_type = 'page_view'), 0) AS conversion
    FROM web_events WHERE event_time::DATE < {SNAPSHOT_TIME_LITERAL}::DATE GROUP BY ALL
), ratios AS (
    SELECT *, events / (SELECT median(events) FROM days) AS traffic_ratio,
           conversion / nullif((SELECT median(conversion) FROM days), 0) AS conversion_ratio
    FROM days
)
SELECT *, CASE WHEN traffic_ratio >= 1.5 AND conversion_ratio >= 1.15 THEN 'both'
               WHEN traffic_ratio >= 1.5 THEN 'volume'
               WHEN conversion_ratio >= 1.15 THEN 'conversion'
               ELSE 'normal' END AS verdict
FROM ratios
"""


def spike_day_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare the busiest day with the other days by device, channel and country."""
    return traffic.spike_day_breakdown(Dataset(spark, data_dir).events(), as_of)


SPIKE_DAY_BREAKDOWN_SQL = f"""
WITH finished AS (
    SELECT *, event_time::DATE AS day FROM web_events WHERE event_time::DATE < {SNAPSHOT_TIME_LITERAL}::DATE
), spike AS (SELECT day FROM finished GROUP BY day ORDER BY count(*) DESC, day LIMIT 1),
tagged AS (
    SELECT unnest(['device', 'referrer', 'country']) AS dimension, unnest([device, referrer, country]) AS value,
           day = (FROM spike) AS on_spike, event_type = 'purchase' AS bought, event_type = 'page_view' AS viewed
    FROM finished
)
SELECT dimension, value, (FROM spike) AS spike_day, count(*) FILTER (on_spike) AS spike_events,
       count(*) FILTER (NOT on_spike) / nullif((SELECT count(DISTINCT day) - 1 FROM finished), 0) AS usual_events,
       count(*) FILTER (on_spike AND bought) / nullif(count(*) FILTER (on_spike AND viewed), 0) AS spike_conversion,
       count(*) FILTER (NOT on_spike AND bought)
           / nullif(count(*) FILTER (NOT on_spike AND viewed), 0) AS usual_conversion
FROM tagged GROUP BY dimension, value
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the whole table, with approximate user and session counts."""
    return kpis.kpi_summary(Dataset(spark, data_dir).events())


def distinct_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact and approximate distinct counts of users and sessions."""
    return kpis.distinct_comparison(Dataset(spark, data_dir).events())


_EXACT_KPI_COLUMNS = """
count(*) AS total_events, count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS sessions,
count(*) FILTER (event_type = 'purchase') AS purchases,
coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue,
(sign(revenue) * (((abs(revenue) * 200)::BIGINT // nullif(purchases, 0) + 1) // 2) * 0.01)::DECIMAL(10, 2)
    AS avg_order_value
"""


def kpi_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over the whole table with exact user and session counts, for accounting and audits."""
    return kpis.kpi_summary(Dataset(spark, data_dir).events(), exact=True)


KPI_SUMMARY_EXACT_SQL = f"SELECT {_EXACT_KPI_COLUMNS} FROM web_events"


def daily_kpis_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact KPIs for each day."""
    return kpis.daily_kpis_exact(Dataset(spark, data_dir).events())


DAILY_KPIS_EXACT_SQL = f"SELECT event_time::DATE AS event_day, {_EXACT_KPI_COLUMNS} FROM web_events GROUP BY event_day"
