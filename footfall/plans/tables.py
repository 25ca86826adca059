"""Plans that load, maintain and profile a temporary copy of the events table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import money_sum
from footfall.plans.snapshot import (
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_events_table,
    create_temp_warehouse,
)
from footfall.reports import storage
from footfall.schema import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.dataset import Dataset
from footfall.sources.table import MONTH_COLUMN, Table
from footfall.sources.warehouse import EVENTS_SPEC
from footfall.streaming.jobs import start_job
from footfall.upkeep import compaction, inserts, retention

_MONTH_KEY = "strftime(event_time, '%Y%m')::INTEGER AS event_month"


def load_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and bulk-load the events table, then summarise it by month, event type and country."""
    return (
        create_temp_events_table(spark, data_dir)
        .read()
        .groupBy(MONTH_COLUMN, "event_type", "country")
        .agg(
            F.count("*").alias("events"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            money_sum("price").alias("price_total"),
        )
    )


LOAD_EVENTS_TABLE_SQL = f"""
SELECT {_MONTH_KEY}, event_type, country, count(*) AS events, min(event_time) AS first_event,
       max(event_time) AS last_event, sum(price)::DECIMAL(18, 2) AS price_total
FROM web_events GROUP BY ALL
"""


def expire_events(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Apply the 90-day retention policy and report the action taken on each monthly partition."""
    table = create_temp_events_table(spark, data_dir)
    before = _snapshot_monthly_row_counts(table)
    retention.expire_events(table, as_of)
    after = (
        table.read()
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias("rows_kept"), F.min("event_time").alias("oldest_kept"))
    )

    rows_expired = F.col("rows_before") - F.col("rows_kept")
    action = (
        F.when(F.col("rows_kept") == 0, "dropped")
        .when(rows_expired == 0, "untouched")
        .otherwise("rewritten")
    )
    summary = (
        before.join(after, MONTH_COLUMN, "left")
        .fillna(0)
        .withColumns({"rows_expired": rows_expired, "action": action})
    )
    return summary.select(
        MONTH_COLUMN,
        "rows_before",
        "rows_expired",
        "rows_kept",
        "oldest_kept",
        "action",
    )


EXPIRE_EVENTS_SQL = f"""
SELECT {_MONTH_KEY}, count(*) AS rows_before, count(*) FILTER (expired) AS rows_expired,
       count(*) FILTER (NOT expired) AS rows_kept, min(event_time) FILTER (NOT expired) AS oldest_kept,
       CASE WHEN bool_and(expired) THEN 'dropped' WHEN bool_or(expired) THEN 'rewritten' ELSE 'untouched' END AS action
FROM (
    SELECT *, date_trunc('second', event_time) + INTERVAL 90 DAY <= {SNAPSHOT_TIME_LITERAL} AS expired FROM web_events
)
GROUP BY event_month
"""


def drop_event_month(
    spark: SparkSession, data_dir: str, month: int = 202402
) -> DataFrame:
    """Drop one monthly partition and report per-month totals to confirm the others are intact."""
    table = create_temp_events_table(spark, data_dir)
    before = _snapshot_monthly_row_counts(table)
    retention.drop_month(table, month)
    agg_exprs = (
        F.count("*").alias("rows_after"),
        money_sum("price").alias("price_total_after"),
    )
    return before.join(
        table.read().groupBy(MONTH_COLUMN).agg(*agg_exprs), MONTH_COLUMN, "left"
    ).fillna(0)


DROP_EVENT_MONTH_SQL = f"""
SELECT event_month, count(*) AS rows_before, if(event_month = 202402, 0, count(*)) AS rows_after,
       if(event_month = 202402, 0, sum(price))::DECIMAL(18, 2) AS price_total_after
FROM (SELECT {_MONTH_KEY}, price FROM web_events) GROUP BY event_month
"""


def compact_and_report(table: Table) -> DataFrame:
    """Compact an events table and report each month's resulting totals and its file counts before and after."""
    before = materialize(
        storage.layout_audit(table).select(
            MONTH_COLUMN, F.col("files").alias("files_before")
        )
    )
    compaction.compact(table)
    after = storage.layout_audit(table).select(
        MONTH_COLUMN, F.col("files").alias("files_after")
    )
    monthly_totals = (
        table.read()
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("event_id").alias("event_ids"),
            money_sum("price").alias("price_total"),
        )
    )
    return monthly_totals.join(before, MONTH_COLUMN).join(after, MONTH_COLUMN)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the events table with one row per event ID."""
    deduped = inserts.dedupe_events(Dataset(spark, data_dir).inserted_events())
    return create_temp_warehouse(spark).save(
        "clean_events", deduped, replace(EVENTS_SPEC, columns=deduped.schema)
    )


DEDUPE_EVENTS_SQL = f"""
SELECT * EXCLUDE (inserted_at), count(*) OVER (PARTITION BY event_id) AS copies
FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inserted_at, {", ".join(EVENT_COLUMNS)}) = 1
"""


def layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events in micro-batches, then audit the table's file layout for performance problems."""
    events = Dataset(spark, data_dir).event_stream()
    warehouse = create_temp_warehouse(spark)
    table = warehouse.events.create()
    start_job(
        events, table.append, warehouse.checkpoint_path("inserts")
    ).awaitTermination()
    return storage.layout_audit(table)


def column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage size and compression ratio of each column in the events table."""
    return storage.column_footprint(create_temp_events_table(spark, data_dir))


def bytes_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of an event as JSON in the replicated topic with its size as a table row."""
    return storage.bytes_per_event(
        Dataset(spark, data_dir).messages(), create_temp_events_table(spark, data_dir)
    )


def _snapshot_monthly_row_counts(table: Table) -> DataFrame:
    return materialize(
        table.read().groupBy(MONTH_COLUMN).agg(F.count("*").alias("rows_before"))
    )
