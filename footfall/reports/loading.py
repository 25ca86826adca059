"""Loader monitoring reports. They only read persisted state, so any process can run them without affecting the load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import count_sum
from footfall.functions.times import timestamp_literal, now, seconds_between
from footfall.reports.delivery import consumer_lag
from footfall.reports.minutes import MINUTE_KEY, merge_partial_aggregates
from footfall.sources.status import MAX_SILENCE
from footfall.sources.warehouse import LOADER, Warehouse


def loader_health(
    warehouse: Warehouse,
    as_of: datetime,
    name: str = LOADER,
    max_silence: timedelta = MAX_SILENCE,
) -> DataFrame:
    """Return the loader's state (running, stopped or failed), source and error, and the events table's freshness."""
    status = warehouse.job_status(name, max_silence)
    events = warehouse.events
    _, latest_partition = max(events.partitions().items(), default=(None, []))
    event_time = events.spec.month_from or F.lit(None).cast("timestamp")
    status_cols = [
        F.lit(getattr(status, field)).cast("string").alias(field)
        for field in ("state", "source", "error")
    ]
    return (
        warehouse.load_ledger.read()
        .agg(
            *status_cols,
            count_sum("messages").alias("messages_read"),
            count_sum("stored").alias("rows_stored"),
        )
        .withColumn(
            "latest_event",
            events.read(latest_partition).agg(F.max(event_time)).scalar(),
        )
        .withColumn(
            "seconds_behind", seconds_between("latest_event", timestamp_literal(as_of))
        )
    )


def loader_positions(
    warehouse: Warehouse, messages: DataFrame, group: str
) -> DataFrame:
    """Return the group's committed offset and consumed and unread counts per partition, plus the table's row count."""
    lag = consumer_lag(
        messages,
        warehouse.commits().filter(F.col("consumer_group") == group),
        now(),
        also_for=[group],
    )
    return lag.join(messages.groupBy("partition_no").count(), "partition_no").select(
        "partition_no",
        "consumer_group",
        "next_offset",
        (F.col("count") - F.col("unread")).alias("consumed"),
        "unread",
        "oldest_unread_at",
        warehouse.events.read().agg(F.count("*")).scalar().alias("table_rows"),
    )


def rollup_backfill_breakdown(warehouse: Warehouse) -> DataFrame:
    """Return the rollup totals with counts of the events inserted before and after the rollup was created."""
    is_after = F.col("inserted_at") >= timestamp_literal(
        warehouse.minute_rollup.created_at()
    )
    stored_counts = (
        warehouse.events.read(stamped=True)
        .groupBy(F.date_trunc("minute", "event_time").alias("minute"), "event_type")
        .agg(
            (F.count("*") - F.count_if(is_after)).alias("stored_before"),
            F.count_if(is_after).alias("stored_after"),
        )
    )
    return (
        merge_partial_aggregates(warehouse.minute_rollup.read())
        .join(stored_counts, MINUTE_KEY, "left")
        .fillna(0)
    )


def aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    """Return the read, stored and rejected message counts, next offset and event time range per partition."""
    return entries.groupBy("partition_no").agg(
        *[F.sum(name).alias(name) for name in ("messages", "stored", "rejected")],
        F.max("next_offset").alias("next_offset"),
        F.min("earliest_event").alias("earliest_event"),
        F.max("latest_event").alias("latest_event"),
    )
