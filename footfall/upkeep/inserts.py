"""Batch inserts into the events table and deduplication of redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.reports.minutes import aggregate_by_minute
from footfall.schema import EVENT_COLUMNS
from footfall.sources.messages import filter_valid_messages, decode_messages
from footfall.sources.warehouse import Warehouse


def insert_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Append events to the table, creating it if needed, and return the rows as stored.

    Their aggregates are then appended to the rollup, if there is one. If the job stops between the two writes,
    `rollup.repair` adds the missing aggregates.
    """
    table = warehouse.events.create()
    has_rollup = warehouse.inserts_feed_rollup()
    inserted_events = table.read(table.append(events)).select(*EVENT_COLUMNS)
    if has_rollup:
        warehouse.minute_rollup.append(aggregate_by_minute(inserted_events))
    return inserted_events


def merge_missing_events(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Insert the earliest valid message for each `event_id` not yet in the table, and return the inserted rows."""
    incoming_events = _keep_first_per_event_id(
        filter_valid_messages(decode_messages(messages)),
        "appended_at",
        "partition_no",
        "log_offset",
    )
    existing_ids = warehouse.events.create().read().select("event_id").distinct()
    return insert_events(
        warehouse, incoming_events.join(existing_ids, "event_id", "left_anti")
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row with the earliest `inserted_at` and the row count as `copies`."""
    return _keep_first_per_event_id(events, "inserted_at")


def _keep_first_per_event_id(df: DataFrame, *order_by: str) -> DataFrame:
    # Unlike a window function, an aggregation reduces a heavily duplicated ID before the shuffle.
    value_columns = [name for name in EVENT_COLUMNS if name != "event_id"]
    return (
        df.groupBy("event_id")
        .agg(
            F.min(F.struct(*order_by, *value_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("event_id", *[f"first.{name}" for name in value_columns], "copies")
    )
