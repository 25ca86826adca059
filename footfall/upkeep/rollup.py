"""Maintenance jobs for the minute rollup table. Each validates its staged files before publishing them.

Attaching, rebuilding and repairing compare two tables, so pause the loader while they run.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schema
from footfall.errors import TableError, ReconciliationError
from footfall.functions.measures import count_sum, money_sum
from footfall.functions.times import get_min_timestamp, timestamp_literal, month_key
from footfall.reports.minutes import (
    MINUTE_KEY,
    merge_partial_aggregates,
    find_drift,
    aggregate_by_minute,
)
from footfall.scratch import materialize
from footfall.sources.table import BatchId, Table
from footfall.sources.warehouse import Warehouse

_BACKFILL_BATCH = BatchId("backfill", 0)


def enable_rollup(warehouse: Warehouse) -> None:
    """Create the rollup if needed and backfill it from the existing events. Every later insert then updates it."""
    attach(warehouse)
    backfill_from_table(warehouse)


def attach(warehouse: Warehouse) -> None:
    """Create an empty rollup that every later insert updates. Use `backfill_from_table` to add the existing events.

    A batch already committed to the events table is left to the backfill, even if the loader has yet to replay it.
    """
    events_manifest = warehouse.events.create().manifest()
    warehouse.minute_rollup.create(
        list(map(BatchId._make, events_manifest.batches.items()))
    )
    _require_insert_fed_rollup(warehouse)


def backfill_from_table(warehouse: Warehouse) -> None:
    """Run `backfill` using the insert timestamps recorded in the events table."""
    rollup = warehouse.minute_rollup
    if not rollup.holds(_BACKFILL_BATCH):
        _require_insert_fed_rollup(warehouse)
        backfill(rollup, warehouse.events.read(stamped=True), rollup.created_at())


def backfill(rollup: Table, events: DataFrame, created_at: datetime) -> None:
    """Add the events inserted before the rollup was created, exactly once.

    The cutoff applies to `inserted_at`, because an old event that arrived after the rollup was created has already
    been counted. Rows with a null `inserted_at` were written before insert timestamps were recorded.
    """
    predates_rollup = F.isnull("inserted_at") | (
        F.col("inserted_at") < timestamp_literal(created_at)
    )
    rollup.append(aggregate_by_minute(events.filter(predates_rollup)), _BACKFILL_BATCH)


def compact(rollup: Table, grace: timedelta = timedelta(0)) -> None:
    """Merge the partial aggregates into one row per minute and event type. See `Table.sweep` for `grace`."""
    folders = rollup.manifest().folders
    partial_aggregates = rollup.read(folders)
    staged_folders = rollup.stage(merge_partial_aggregates(partial_aggregates))
    rollup.audit(
        staged_folders, partial_aggregates, count_sum("events"), money_sum("revenue")
    )
    rollup.publish(add=staged_folders, retire=folders)
    rollup.sweep(grace)


def rebuild(rollup: Table, events: DataFrame, *included_batches: BatchId) -> None:
    """Overwrite the rollup with the aggregates of `events` and mark `included_batches` as committed."""
    folders = rollup.manifest().folders
    staged_folders = rollup.stage(aggregate_by_minute(events))
    per_event_measures = events.select(
        F.lit(1).alias("events"), F.col("price").alias("revenue")
    )
    rollup.audit(
        staged_folders, per_event_measures, count_sum("events"), money_sum("revenue")
    )
    rollup.publish(
        add=staged_folders, retire=folders, batches=[_BACKFILL_BATCH, *included_batches]
    )
    rollup.sweep()


def rebuild_from_table(rollup: Table, events_table: Table) -> None:
    """Run `rebuild` from an events table. Its committed batches are not counted again if a loader replays them."""
    events_manifest = events_table.manifest()
    rebuild(
        rollup,
        events_table.read(events_manifest.folders),
        *map(BatchId._make, events_manifest.batches.items()),
    )


def repair(rollup: Table, events: DataFrame, since: datetime) -> DataFrame:
    """Reconcile the rollup with `events` from minute `since` onward, and return the drift that was corrected.

    Earlier minutes keep their totals, as their events may have expired. Partitions without drift are not rewritten.
    """
    partitions = rollup.partitions()
    folders = [
        folder
        for partition_folders in partitions.values()
        for folder in partition_folders
    ]
    drift = materialize(find_drift(events, rollup.read(folders), since))
    (drifted_months,) = drift.agg(F.collect_set(month_key("minute"))).first()
    if drifted_months:
        drifted_folders = [
            folder for month in drifted_months for folder in partitions.get(month, [])
        ]
        unchanged_totals = merge_partial_aggregates(rollup.read(drifted_folders)).join(
            drift, MINUTE_KEY, "left_anti"
        )
        corrected_totals = drift.filter(F.isnotnull("raw_events")).select(
            *MINUTE_KEY, "raw_events", "raw_revenue"
        )
        staged_folders = rollup.stage(
            unchanged_totals.union(
                corrected_totals.toDF(*schema.MINUTE_TOTAL_SCHEMA.names)
            )
        )
        validate_partials(
            events,
            rollup.read({*folders, *staged_folders} - set(drifted_folders)),
            since,
        )
        rollup.publish(add=staged_folders, retire=drifted_folders)
        rollup.sweep()
    return drift


def validate_against_stored_events(warehouse: Warehouse) -> None:
    """Raise `ReconciliationError` if the rollup does not match the events table.

    The rollup is retained longer than the events, so the comparison starts after the oldest event's minute, which
    may be partly expired.
    """
    events = warehouse.events.read()
    partial_aggregates = warehouse.minute_rollup.read()
    since = F.date_trunc("minute", get_min_timestamp(events, "event_time")) + timedelta(
        minutes=1
    )
    validate_partials(
        events.filter(F.col("event_time") >= since),
        partial_aggregates.filter(F.col("minute") >= since),
    )


def validate_partials(
    events: DataFrame, partial_aggregates: DataFrame, since: datetime | None = None
) -> None:
    """Raise `ReconciliationError` if the partial aggregates differ from the events for any minute and event type."""
    mismatch = find_drift(events, partial_aggregates, since).first()
    if mismatch:
        raise ReconciliationError(
            f"The rollup does not match the events, for example in {mismatch}."
        )


def _require_insert_fed_rollup(warehouse: Warehouse) -> None:
    if not warehouse.inserts_feed_rollup():
        raise TableError(
            f"A live view feeds the rollup of {warehouse.path}, so the events table cannot feed it too."
        )
