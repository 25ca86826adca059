"""Plans for the session, funnel and page reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.snapshot import (
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_warehouse,
)
from footfall.reports import funnels, pages, sessions
from footfall.sources.dataset import Dataset

_FULL_ORDER = (
    "event_time, event_id, event_type, user_id, url, referrer, device, browser, country"
)

# Computes each session's funnel level by brute force over all combinations of view, add-to-cart and purchase events.
SESSION_FUNNEL_LEVELS_SQL = """
WITH steps AS (SELECT DISTINCT session_id, event_type, floor(epoch(event_time)) AS t FROM web_events),
pairs AS (
    SELECT session_id, v.t AS viewed, c.t AS carted FROM steps v JOIN steps c USING (session_id)
    WHERE v.event_type = 'page_view' AND c.event_type = 'add_to_cart' AND c.t BETWEEN v.t AND v.t + 86400
), chains AS (
    SELECT session_id, if(event_type = 'page_view', 1, 0) AS level, 0 AS span FROM steps
    UNION ALL SELECT session_id, 2, carted - viewed FROM pairs
    UNION ALL SELECT session_id, 3, t - viewed FROM pairs JOIN steps USING (session_id)
              WHERE event_type = 'purchase' AND t >= carted
)
SELECT session_id, max(level) FILTER (span <= 3600) AS level_hour, max(level) FILTER (span <= 86400) AS level_day
FROM chains GROUP BY session_id
"""


def session_funnel_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deepest funnel step each session reaches within one-hour and one-day windows."""
    return funnels.session_funnel_levels(Dataset(spark, data_dir).events())


def stage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage: view, add to cart and purchase."""
    return funnels.stage_reach(Dataset(spark, data_dir).events())


STAGE_REACH_SQL = """
SELECT (SELECT count(DISTINCT session_id) FROM web_events WHERE event_type = 'page_view') AS viewed,
       (SELECT count(DISTINCT session_id) FROM web_events WHERE event_type = 'add_to_cart') AS carted,
       (SELECT count(DISTINCT session_id) FROM web_events WHERE event_type = 'purchase') AS purchased
"""


def funnel_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by the level reached in the ordered view, cart, purchase funnel within one hour."""
    return funnels.funnel_distribution(Dataset(spark, data_dir).events())


FUNNEL_DISTRIBUTION_SQL = f"""
SELECT level_hour AS level, count(*) AS sessions,
       ((count(*) * 2000 // (SELECT count(DISTINCT session_id) FROM web_events) + 1) // 2 * 0.1)::DECIMAL(4, 1)
           AS pct_of_sessions
FROM ({SESSION_FUNNEL_LEVELS_SQL}) GROUP BY level_hour
"""


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drop-off in the one-hour funnel by device and channel."""
    return funnels.funnel_by_segment(Dataset(spark, data_dir).events())


FUNNEL_BY_SEGMENT_SQL = f"""
SELECT device, referrer, count(*) AS sessions, count(*) FILTER (level_hour >= 1) AS viewed,
       count(*) FILTER (level_hour >= 2) AS carted, count(*) FILTER (level_hour = 3) AS purchased,
       purchased / nullif(viewed, 0) AS completion
FROM (FROM web_events QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY {_FULL_ORDER}) = 1)
JOIN ({SESSION_FUNNEL_LEVELS_SQL}) USING (session_id)
GROUP BY device, referrer
"""


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the time from view to cart and to purchase, to help size the funnel window."""
    return funnels.funnel_step_times(Dataset(spark, data_dir).events())


FUNNEL_STEP_TIMES_SQL = """
WITH steps AS (SELECT DISTINCT session_id, event_type, floor(epoch(event_time)) AS t FROM web_events),
spans AS (
    SELECT min(c.t - v.t) AS carted, min(p.t - v.t) AS purchased
    FROM (FROM steps WHERE event_type = 'add_to_cart') c
    ASOF JOIN (FROM steps WHERE event_type = 'page_view') v ON v.session_id = c.session_id AND v.t <= c.t
    ASOF LEFT JOIN (FROM steps WHERE event_type = 'purchase') p ON p.session_id = c.session_id AND p.t >= c.t
    GROUP BY c.session_id
)
SELECT stage, count(*) AS sessions, quantile_cont(seconds, 0.5) AS p50_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds, quantile_cont(seconds, 0.99) AS p99_seconds
FROM (UNPIVOT spans ON carted, purchased INTO NAME stage VALUE seconds) GROUP BY stage
"""


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find sessions with add-to-cart events not followed by a purchase within an hour, and the abandoned value."""
    return funnels.abandoned_carts(Dataset(spark, data_dir).events(), as_of)


ABANDONED_CARTS_SQL = f"""
SELECT session_id, count(*) AS carts, sum(price)::DECIMAL(18, 2) AS cart_value, max(event_time) AS last_cart_at
FROM web_events AS cart
WHERE event_type = 'add_to_cart' AND event_time < {SNAPSHOT_TIME_LITERAL} - INTERVAL 1 HOUR AND NOT EXISTS (
    FROM web_events AS later
    WHERE later.session_id = cart.session_id AND later.event_type = 'purchase'
      AND floor(epoch(later.event_time)) - floor(epoch(cart.event_time)) BETWEEN 0 AND 3600
)
GROUP BY session_id
"""


def view_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-overlapping view-then-purchase matches, treating the whole table as one event sequence."""
    return sessions.view_purchase_sequences(Dataset(spark, data_dir).events())


_SEQUENCE_MATCHES = """
coalesce(len(regexp_extract_all(string_agg(
    CASE event_type WHEN 'page_view' THEN 'v' WHEN 'purchase' THEN 'p' ELSE '-' END, ''
    ORDER BY event_time, event_id, event_type
), 'v.*?p')), 0)
"""

VIEW_PURCHASE_SEQUENCES_SQL = (
    f"SELECT {_SEQUENCE_MATCHES} AS view_then_purchase_sequences FROM web_events"
)


def session_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-overlapping view-then-purchase matches per session."""
    return sessions.session_sequences(Dataset(spark, data_dir).events())


SESSION_SEQUENCES_SQL = f"SELECT session_id, {_SEQUENCE_MATCHES} AS sequences FROM web_events GROUP BY session_id"


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the events in each session and compute the seconds since the previous event."""
    return sessions.session_steps(Dataset(spark, data_dir).events())


SESSION_STEPS_SQL = """
SELECT session_id, row_number() OVER in_order AS step, event_id, event_time, event_type,
       (floor(epoch(event_time)) - lag(floor(epoch(event_time))) OVER in_order)::BIGINT AS secs_since_prev
FROM web_events WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id, event_type)
"""


def busiest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten sessions with the most events, to spot bots and stuck clients."""
    return sessions.busiest_sessions(Dataset(spark, data_dir).events())


BUSIEST_SESSIONS_SQL = """
SELECT session_id, count(*) AS events FROM web_events GROUP BY session_id ORDER BY events DESC, session_id LIMIT 10
"""


def busiest_session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the busiest session's events in order, with the seconds between them."""
    return sessions.busiest_session_timeline(Dataset(spark, data_dir).events())


BUSIEST_SESSION_TIMELINE_SQL = f"""
SELECT event_time, event_type, url, row_number() OVER in_order AS step,
       (floor(epoch(event_time)) - lag(floor(epoch(event_time))) OVER in_order)::BIGINT AS secs_since_prev
FROM web_events SEMI JOIN (FROM ({BUSIEST_SESSIONS_SQL}) ORDER BY events DESC, session_id LIMIT 1) USING (session_id)
WINDOW in_order AS (ORDER BY event_time, event_id, event_type, url)
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table with user, traffic source, entry and exit pages, duration and revenue."""
    return create_temp_warehouse(spark).save(
        "sessions", sessions.session_summary(Dataset(spark, data_dir).events())
    )


SESSION_SUMMARY_SQL = f"""
SELECT session_id, arg_min(user_id, step) AS user_id, arg_min(device, step) AS device,
       arg_min(referrer, step) AS referrer, arg_min(country, step) AS country,
       arg_min(url, step) AS entry_page, arg_max(url, step) AS exit_page,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       (floor(epoch(ended_at)) - floor(epoch(started_at)))::BIGINT AS duration_seconds, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY {_FULL_ORDER}) AS step FROM web_events)
GROUP BY session_id
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, share and average duration of each page-to-page transition."""
    return pages.page_transitions(Dataset(spark, data_dir).events())


PAGE_TRANSITIONS_SQL = """
WITH moves AS (
    SELECT lag(url) OVER in_order AS from_url, url AS to_url,
           floor(epoch(event_time)) - lag(floor(epoch(event_time))) OVER in_order AS seconds
    FROM web_events WHERE event_type = 'page_view'
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id, url)
)
SELECT from_url, to_url, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share,
       avg(seconds) AS avg_seconds
FROM moves WHERE from_url IS NOT NULL GROUP BY from_url, to_url
"""


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, entries, exits, bounces and converting entries for every page."""
    return pages.page_performance(Dataset(spark, data_dir).events())


PAGE_PERFORMANCE_SQL = """
WITH numbered AS (
    SELECT url, session_id, row_number() OVER (PARTITION BY session_id ORDER BY event_time, event_id, url) AS step,
           count(*) OVER (PARTITION BY session_id) AS steps,
           session_id IN (SELECT session_id FROM web_events WHERE event_type = 'purchase') AS converts
    FROM web_events WHERE event_type = 'page_view'
)
SELECT url, count(*) AS views, count(DISTINCT session_id) AS sessions, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (step = steps) AS exits, count(*) FILTER (steps = 1) AS bounces,
       count(*) FILTER (step = 1 AND converts) AS converting_entries
FROM numbered GROUP BY url
"""


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each page, the probability that a path from that page ends in a purchase."""
    return pages.page_purchase_chance(Dataset(spark, data_dir).events())


PAGE_PURCHASE_CHANCE_SQL = """
WITH RECURSIVE moves AS (
    SELECT url, lead(url) OVER in_order AS next_url,
           (lead(event_type, 1, '') OVER in_order = 'purchase')::INTEGER AS buys
    FROM web_events WHERE event_type IN ('page_view', 'purchase')
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id, event_type, url)
    QUALIFY event_type = 'page_view'
), chances AS (
    SELECT 0 AS depth, url, 0::DOUBLE AS chance FROM moves GROUP BY url
    UNION ALL
    SELECT (SELECT max(depth) + 1 FROM chances), moves.url, avg(if(buys = 1, 1, coalesce(chance, 0)))
    FROM moves LEFT JOIN chances ON chances.url = moves.next_url
    WHERE (SELECT max(depth) FROM chances) < 20 GROUP BY moves.url
)
SELECT url, count(*) AS views, avg(buys) AS direct_chance, any_value(chance) AS purchase_chance
FROM moves JOIN chances USING (url) WHERE depth = 20 GROUP BY url
"""
