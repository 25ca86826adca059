"""Retention policy: deleting expired events from the events table."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.times import to_month_key, to_utc
from footfall.sources.table import Table
from footfall.sources.warehouse import filter_events_before, filter_events_since

RETENTION = timedelta(days=90)


def expires_at(retention: timedelta = RETENTION) -> Column:
    """Return an event's expiry time: `event_time` truncated to seconds, plus the retention period.

    The boundary is inclusive, so the event is already expired at that instant.
    """
    return F.date_trunc("second", "event_time") + retention


def retention_cutoff(as_of: datetime, retention: timedelta = RETENTION) -> datetime:
    """Return the earliest event time that has not expired."""
    return (to_utc(as_of) - retention).replace(microsecond=0) + timedelta(seconds=1)


def first_fully_retained_minute(
    as_of: datetime, retention: timedelta = RETENTION
) -> datetime:
    """Return the first minute in which no event has expired."""
    return (to_utc(as_of) - retention).replace(second=0, microsecond=0) + timedelta(
        minutes=1
    )


def expire_events(
    table: Table,
    as_of: datetime,
    retention: timedelta = RETENTION,
    grace: timedelta = timedelta(0),
) -> None:
    """Delete expired events. Only the cutoff's month partition is read, and it is rewritten only if it contains any."""
    cutoff = retention_cutoff(as_of, retention)
    partitions = table.partitions()
    folders_to_remove = [
        folder
        for month, folders in partitions.items()
        if month < to_month_key(cutoff)
        for folder in folders
    ]
    staged_folders = []

    boundary_folders = partitions.get(to_month_key(cutoff), [])
    boundary_events = table.read(boundary_folders, stamped=True)
    if not filter_events_before(boundary_events, cutoff).isEmpty():
        retained_events = filter_events_since(boundary_events, cutoff)
        staged_folders = table.stage(retained_events)
        table.audit(staged_folders, retained_events, F.count("*"))
        folders_to_remove += boundary_folders

    if folders_to_remove:
        table.publish(add=staged_folders, retire=folders_to_remove)
    table.sweep(grace)


def drop_month(table: Table, month: int) -> None:
    """Drop one month partition, such as 202402, without reading any data. Do nothing if it does not exist."""
    folders = table.partitions().get(month)
    if folders:
        table.publish(retire=folders)
        table.sweep()
