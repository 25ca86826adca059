"""Plans that monitor data quality and query workload, or run custom SQL checks."""

from datetime import datetime
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.snapshot import SNAPSHOT_TIME, SNAPSHOT_TIME_LITERAL
from footfall.reports import quality, workload
from footfall.sources.dataset import EVENTS, MINUTE_PARTIALS, Dataset
from footfall.sql_scripts import run_script


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency to determine when a day's metrics can be considered final."""
    return quality.arrival_delay_profile(Dataset(spark, data_dir).inserted_events())


ARRIVAL_DELAY_PROFILE_SQL = """
SELECT event_day,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'under_minute' WHEN delay < 3600 THEN 'under_hour'
            WHEN delay < 86400 THEN 'under_day' WHEN delay < 604800 THEN 'under_week' ELSE 'later' END AS delay_band,
       count(*) AS events, max(delay)::BIGINT AS max_delay_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS share_of_day
FROM (
    SELECT event_time::DATE AS event_day, floor(epoch(inserted_at)) - floor(epoch(event_time)) AS delay FROM web_events
)
GROUP BY event_day, delay_band
"""


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on event ids, types, prices, timestamps and sessions."""
    return quality.event_quality_report(Dataset(spark, data_dir).inserted_events())


EVENT_QUALITY_REPORT_SQL = """
SELECT 'repeated_event_id' AS check_name, count(*) AS checked, count(*) FILTER (n > 1) AS failed
FROM (SELECT count(*) AS n FROM web_events GROUP BY event_id)
UNION ALL SELECT 'unstable_session', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT (user_id, referrer, device, browser, country)) AS n FROM web_events GROUP BY session_id)
UNION ALL SELECT 'unknown_type', count(*),
       count(*) FILTER (event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase')) FROM web_events
UNION ALL SELECT 'missing_price', count(*),
       count(*) FILTER (event_type IN ('add_to_cart', 'purchase') AND price <= 0) FROM web_events
UNION ALL SELECT 'stray_price', count(*),
       count(*) FILTER (event_type NOT IN ('add_to_cart', 'purchase') AND price <> 0) FROM web_events
UNION ALL SELECT 'future_time', count(*), count(*) FILTER (event_time > inserted_at) FROM web_events
"""


def workload_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the last two hours of the query log by statement type."""
    return workload.workload_summary(Dataset(spark, data_dir).query_log(), as_of)


WORKLOAD_SUMMARY_SQL = f"""
SELECT coalesce(kind, 'unknown') AS kind, count(*) AS queries, avg(duration_ms) AS avg_duration_ms,
       coalesce(sum(rows_read), 0)::BIGINT AS rows_read, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM (SELECT DISTINCT * FROM query_log WHERE started_at >= {SNAPSHOT_TIME_LITERAL} - INTERVAL 2 HOUR) GROUP BY 1
"""


def rollup_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows read and duration for logged queries on the raw events versus the rollup."""
    return workload.rollup_cost_comparison(
        Dataset(spark, data_dir).query_log(), EVENTS, MINUTE_PARTIALS
    )


ROLLUP_COST_COMPARISON_SQL = """
WITH selects AS (SELECT DISTINCT * FROM query_log WHERE kind = 'select')
SELECT *, raw_avg_rows / nullif(rollup_avg_rows, 0) AS rows_ratio, raw_avg_ms / nullif(rollup_avg_ms, 0) AS time_ratio
FROM (
    SELECT count(*) AS raw_queries, avg(rows_read) AS raw_avg_rows, avg(duration_ms) AS raw_avg_ms
    FROM selects WHERE main_table = 'web_events'
) POSITIONAL JOIN (
    SELECT count(*) AS rollup_queries, avg(rows_read) AS rollup_avg_rows, avg(duration_ms) AS rollup_avg_ms
    FROM selects WHERE main_table = 'minute_partials'
)
"""


def run_sql_file(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run a SQL script, by default the bundled `morning_checks.sql`.

    The results have different schemas, so each row is returned as JSON in `result`, along with its `statement_no`.
    """
    sql_file = (
        Path(path) if path else resources.files(__package__) / "morning_checks.sql"
    )
    results = run_script(
        Dataset(spark, data_dir), sql_file.read_text(encoding="utf-8"), as_of
    )
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    combined_df = spark.range(0).select(
        F.lit(0).alias("statement_no"), F.lit("").alias("result")
    )
    for statement_no, result_df in enumerate(results, start=1):
        combined_df = combined_df.union(result_df.select(F.lit(statement_no), row_json))
    return combined_df
