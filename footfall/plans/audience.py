"""Plans for user-level reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.snapshot import create_temp_warehouse
from footfall.reports import audience, visits
from footfall.sources.dataset import Dataset

USER_LATEST_SQL = """
SELECT user_id, url AS last_page, device AS last_device, event_time AS last_seen,
       count(*) OVER (PARTITION BY user_id) AS events
FROM web_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC, url DESC, device DESC) = 1
"""


def latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently seen users with their last page and device."""
    return audience.most_recent_users(Dataset(spark, data_dir).events())


LATEST_PER_USER_SQL = f"{USER_LATEST_SQL} ORDER BY last_seen DESC, user_id LIMIT 10"


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's active days with the number of days since their first visit."""
    return audience.user_active_days(Dataset(spark, data_dir).events())


USER_ACTIVE_DAYS_SQL = """
SELECT user_id, event_time::DATE AS active_day, first_day, event_time::DATE - first_day AS days_since_first,
       count(*) AS events
FROM web_events JOIN (SELECT user_id, min(event_time)::DATE AS first_day FROM web_events GROUP BY ALL) USING (user_id)
GROUP BY ALL
"""


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users active N days after their first visit."""
    return audience.retention_curve(Dataset(spark, data_dir).events())


RETENTION_CURVE_SQL = f"SELECT days_since_first, count(*) AS users FROM ({USER_ACTIVE_DAYS_SQL}) GROUP BY ALL"


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new users."""
    return audience.cohort_retention(Dataset(spark, data_dir).events())


COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week FROM web_events GROUP BY user_id)
)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INTEGER AS weeks_since_first,
       count(DISTINCT user_id) AS users, cohort_users, users / cohort_users AS retention
FROM web_events JOIN members USING (user_id) GROUP BY cohort_week, weeks_since_first, cohort_users
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts for every day."""
    return audience.rolling_active_users(Dataset(spark, data_dir).events())


ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM web_events),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_day FROM active)
SELECT event_day, count(DISTINCT user_id) FILTER (day = event_day) AS daily_users,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN event_day - 29 AND event_day GROUP BY event_day
"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's stored events into visits using a 30-minute inactivity gap."""
    return visits.user_visits(Dataset(spark, data_dir).events())


USER_VISITS_SQL = """
WITH openings AS (
    SELECT user_id, event_time AS visit_start FROM web_events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time)
    QUALIFY coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE, true)
)
SELECT e.user_id, visit_start, max(event_time) AS visit_end, count(*) AS events,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2) AS revenue
FROM web_events e ASOF JOIN openings ON e.user_id = openings.user_id AND event_time >= visit_start
GROUP BY ALL
"""


def weekly_audience_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily audience sketches and estimate weekly distinct users from the sketches alone."""
    sketches_df = audience.daily_audience_sketches(Dataset(spark, data_dir).events())
    return audience.weekly_audience(
        create_temp_warehouse(spark).save("daily_audience", sketches_df)
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of the ten largest channels."""
    return audience.channel_audience_overlap(Dataset(spark, data_dir).events())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that share sessions into connected components, so that a household counts once."""
    return audience.user_connected_components(Dataset(spark, data_dir).events())


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE members AS (SELECT DISTINCT session_id, user_id FROM web_events WHERE session_id <> ''),
links AS (SELECT DISTINCT a.user_id AS near, b.user_id AS far FROM members a JOIN members b USING (session_id)),
reachable AS (
    SELECT DISTINCT user_id, user_id AS reached FROM web_events
    UNION SELECT user_id, far FROM reachable JOIN links ON near = reached
), spending AS (
    SELECT user_id, coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS spent FROM web_events GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_users,
       (sum(spent) OVER (PARTITION BY group_id))::DECIMAL(18, 2) AS group_revenue
FROM (SELECT user_id, min(reached) AS group_id FROM reachable GROUP BY user_id) JOIN spending USING (user_id)
"""
