"""Plans that read, reconcile and repair the minute rollup. Writes go to a temporary copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.snapshot import (
    ROLLUP_CREATED_AT,
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_rollup_table,
)
from footfall.reports.minutes import (
    MINUTE_KEY,
    merge_partial_aggregates,
    find_drift,
    aggregate_by_minute,
    latest_minute_totals,
)
from footfall.sources.dataset import Dataset
from footfall.sources.table import MONTH_COLUMN
from footfall.upkeep import rollup
from footfall.upkeep.retention import first_fully_retained_minute

RAW_MINUTE_TOTALS_SQL = """
SELECT date_trunc('minute', event_time) AS minute, event_type, count(*) AS events, sum(price)::DECIMAL(18, 2) AS revenue
FROM web_events GROUP BY ALL
"""

_ROLLUP_TOTALS = """
SELECT minute_start AS minute, event_type, sum(event_count)::BIGINT AS events, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM minute_partials GROUP BY ALL
"""

_NEWEST_TWENTY = "ORDER BY minute DESC, events DESC, event_type LIMIT 20"
_IS_RETAINED = f"minute > {SNAPSHOT_TIME_LITERAL} - INTERVAL 90 DAY"


def read_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's 20 latest minute totals from the rollup."""
    return latest_minute_totals(
        merge_partial_aggregates(Dataset(spark, data_dir).minute_partials())
    )


READ_MINUTE_ROLLUP_SQL = f"{_ROLLUP_TOTALS} {_NEWEST_TWENTY}"


def latest_minutes_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's 20 latest minute totals from raw events, as a baseline for the rollup."""
    return latest_minute_totals(aggregate_by_minute(Dataset(spark, data_dir).events()))


LATEST_MINUTES_FROM_RAW_SQL = f"{RAW_MINUTE_TOTALS_SQL} {_NEWEST_TWENTY}"


def minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all raw events by minute and event type, giving the expected contents of the rollup."""
    return aggregate_by_minute(Dataset(spark, data_dir).events())


MINUTE_SUMMARY_SQL = RAW_MINUTE_TOTALS_SQL


def compact_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rollup's partial aggregates into one stored row per minute and event type."""
    table = create_temp_rollup_table(spark, data_dir)
    rollup.compact(table)
    return table.read().drop(MONTH_COLUMN)


COMPACT_MINUTE_ROLLUP_SQL = _ROLLUP_TOTALS


def backfill_minute_rollup(
    spark: SparkSession, data_dir: str, created_at: datetime = ROLLUP_CREATED_AT
) -> DataFrame:
    """Backfill the rollup, exactly once, with the events inserted before it was created."""
    table = create_temp_rollup_table(spark, data_dir)
    rollup.backfill(table, Dataset(spark, data_dir).inserted_events(), created_at)
    return merge_partial_aggregates(table.read())


BACKFILL_MINUTE_ROLLUP_SQL = f"""
SELECT minute, event_type, sum(events)::BIGINT AS events, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (
    {_ROLLUP_TOTALS}
    UNION ALL
    SELECT date_trunc('minute', event_time), event_type, 1, price
    FROM web_events WHERE inserted_at < '{ROLLUP_CREATED_AT}'
)
GROUP BY ALL
"""


def rebuild_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard a drifted rollup and rebuild it from all raw events."""
    table = create_temp_rollup_table(spark, data_dir)
    rollup.rebuild(table, Dataset(spark, data_dir).events())
    return table.read().drop(MONTH_COLUMN)


REBUILD_MINUTE_ROLLUP_SQL = RAW_MINUTE_TOTALS_SQL


def reconcile_minute_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find the minutes within the retention period where the rollup has drifted from the raw events."""
    dataset = Dataset(spark, data_dir)
    return find_drift(
        dataset.events(), dataset.minute_partials(), first_fully_retained_minute(as_of)
    )


RECONCILE_MINUTE_ROLLUP_SQL = f"""
SELECT *, CASE WHEN rollup_events IS NULL THEN 'missing' WHEN raw_events IS NULL THEN 'orphan'
               WHEN rollup_events > raw_events THEN 'over' WHEN rollup_events < raw_events THEN 'under'
               ELSE 'revenue' END AS status
FROM ({RAW_MINUTE_TOTALS_SQL}) AS raw(minute, event_type, raw_events, raw_revenue)
FULL JOIN ({_ROLLUP_TOTALS}) AS summed(minute, event_type, rollup_events, rollup_revenue) USING (minute, event_type)
WHERE {_IS_RETAINED} AND (raw_events IS DISTINCT FROM rollup_events OR raw_revenue IS DISTINCT FROM rollup_revenue)
"""


def repair_minute_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Repair the rollup's drifted keys in place, preserving rows whose raw events have expired."""
    table = create_temp_rollup_table(spark, data_dir)
    drift = rollup.repair(
        table, Dataset(spark, data_dir).events(), first_fully_retained_minute(as_of)
    )
    action = (
        F.when(F.isnull("status"), "kept")
        .when(F.col("status") == "missing", "inserted")
        .otherwise("updated")
    )
    repaired = merge_partial_aggregates(table.read())
    return repaired.join(drift, MINUTE_KEY, "left").select(
        *repaired.columns, action.alias("action")
    )


REPAIR_MINUTE_ROLLUP_SQL = f"""
WITH old AS ({_ROLLUP_TOTALS})
SELECT *, 'kept' AS action FROM old WHERE NOT {_IS_RETAINED}
UNION ALL
SELECT raw.*, CASE WHEN old.events IS NULL THEN 'inserted'
                   WHEN old.events = raw.events AND old.revenue = raw.revenue THEN 'kept' ELSE 'updated' END
FROM ({RAW_MINUTE_TOTALS_SQL}) AS raw LEFT JOIN old USING (minute, event_type) WHERE {_IS_RETAINED}
"""
