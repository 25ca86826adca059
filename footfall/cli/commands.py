"""CLI commands. Each function's docstring is used as its help text."""

import inspect
import os
from datetime import datetime, timedelta
from pathlib import Path

from footfall.cli.waiting import await_termination
from footfall.functions.times import now
from footfall.plans.index import all_plans
from footfall.plans.tables import compact_and_report
from footfall.reports import storage
from footfall.reports.loading import loader_health
from footfall.session import build_session
from footfall.sources import catalog
from footfall.sources.dataset import Dataset
from footfall.sources.files import Directory
from footfall.sources.messages import encode_events, parse_fields, decode_valid_events
from footfall.sources.table import Table
from footfall.sources.topic import (
    StartingOffsets,
    get_committed_offsets,
    topic_from_settings,
)
from footfall.sources.warehouse import Warehouse
from footfall.sql_scripts import run_script
from footfall.streaming import journeys, views
from footfall.streaming.loader import Loader
from footfall.upkeep import compaction, inserts, quarantine, retention, rollup
from footfall.upkeep.routine import TableMaintenance

VIEWS = {
    view.name: view
    for view in (
        views.MinuteTotals,
        views.UserLatest,
        views.SlidingRevenue,
        views.HourlyUniques,
        views.DeduplicatedEvents,
        views.TrafficAlerts,
        journeys.UserVisits,
        journeys.CheckoutWaits,
        journeys.DailyFunnel,
    )
}


def ingest(
    warehouse: str,
    start: StartingOffsets,
    resume_from: str | None,
    group: str | None,
    with_rollup: bool,
    upkeep_every: int | None,
    days: int,
    as_of: datetime | None,
    drain: bool,
    every: int,
) -> None:
    """Ingest the topic configured by the FOOTFALL_* settings until stopped or drained."""
    topic = topic_from_settings()
    columns = os.environ.get("FOOTFALL_COLUMNS")
    tables = Warehouse(
        build_session(), warehouse, parse_fields(columns) if columns else None
    )
    tables.require_idle()
    if resume_from:
        start = get_committed_offsets(
            _open_dataset(resume_from).commits(), group or topic.group
        )
    if with_rollup:
        rollup.enable_rollup(tables)
    maintenance = upkeep_every and TableMaintenance(
        lambda: as_of or now(), timedelta(days=days), upkeep_every
    )
    loader = Loader(tables, topic, start, upkeep=maintenance)
    try:
        query = loader.run(None if drain else timedelta(seconds=every))
        has_finished = await_termination(
            query, lambda: loader.health(as_of or now()).show(truncate=False)
        )
    finally:
        loader.stop()
    loader.progress().orderBy("partition_no").show(truncate=False)
    if maintenance and has_finished:
        maintenance.run_and_check(tables)
    elif with_rollup and has_finished:
        rollup.validate_against_stored_events(tables)


def health(warehouse: str, as_of: datetime | None, max_silence: int) -> None:
    """Print the state, source and freshness of the warehouse's loader, wherever it runs."""
    report = loader_health(
        _warehouse(warehouse),
        as_of or now(),
        max_silence=timedelta(seconds=max_silence),
    )
    report.show(truncate=False, vertical=True)


def watch(
    view: str, warehouse: str, start: StartingOffsets, drain: bool, every: int
) -> None:
    """Update a streaming view from the topic configured by the FOOTFALL_* settings."""
    topic = topic_from_settings()
    tables = _warehouse(warehouse)
    events = decode_valid_events(
        topic.read_stream(tables.spark, tables.checkpoint_path(view), start)
    )
    query = VIEWS[view](tables).follow(
        events, None if drain else timedelta(seconds=every)
    )
    await_termination(query, lambda: print(query.status["message"]))


def show(view: str, warehouse: str, rows: int) -> None:
    """Print a streaming view's current result."""
    VIEWS[view](_warehouse(warehouse)).read().show(rows, truncate=False)


def publish(data: str) -> None:
    """Publish events to the topic configured by the FOOTFALL_* settings, to seed or replay it."""
    sent_count = topic_from_settings().send(encode_events(_open_dataset(data).events()))
    print(f"Sent {sent_count} messages.")


def load(data: str, warehouse: str) -> None:
    """Create the events table if absent and bulk-load events into it."""
    with _warehouse(warehouse).claimed() as tables:
        print(
            f"Inserted {inserts.insert_events(tables, _open_dataset(data).events()).count()} events."
        )


def merge(data: str, warehouse: str) -> None:
    """Insert the events from a topic export that are missing from the table."""
    with _warehouse(warehouse).claimed() as tables:
        print(
            f"Inserted {inserts.merge_missing_events(tables, _open_dataset(data).messages()).count()} events."
        )


def replay(data: str, warehouse: str) -> None:
    """Replay quarantined messages that have a valid payload in the dataset's message_corrections table."""
    with _warehouse(warehouse).claimed() as tables:
        quarantine.replay_corrections(tables, _open_dataset(data).corrections())
    print(
        f"{tables.releases.read().count()} messages are released, {tables.quarantine.read().count()} quarantined."
    )


def expire(warehouse: str, as_of: datetime | None, days: int) -> None:
    """Remove events older than the retention period from the table."""
    with _warehouse(warehouse).claimed() as tables:
        retention.expire_events(tables.events, as_of or now(), timedelta(days=days))
    _print_orphan_files(tables.events)


def drop_month(month: int, warehouse: str) -> None:
    """Drop one monthly partition from the events table."""
    with _warehouse(warehouse).claimed() as tables:
        retention.drop_month(tables.events, month)
    _print_orphan_files(tables.events)


def drop_table(warehouse: str) -> None:
    """Drop the events table."""
    with _warehouse(warehouse).claimed() as tables:
        tables.events.drop()
    _print_orphan_files(tables.events)


def compact(warehouse: str, report: bool) -> None:
    """Compact the events table's small files and merge the rollup's partial aggregates."""
    with _warehouse(warehouse).claimed() as tables:
        if report:
            compact_and_report(tables.events).orderBy("event_month").show(
                len(tables.events.partitions())
            )
        else:
            compaction.compact(tables.events)
        if tables.minute_rollup.exists():
            rollup.compact(tables.minute_rollup)
    _print_orphan_files(tables.events)


def attach_rollup(warehouse: str) -> None:
    """Create an empty rollup that later inserts will update. Pause the loader while this runs, then backfill."""
    with _warehouse(warehouse).claimed(needs_idle=True) as tables:
        rollup.attach(tables)


def backfill_rollup(warehouse: str) -> None:
    """Backfill the rollup, once, with the events stored before it was created."""
    with _warehouse(warehouse).claimed() as tables:
        rollup.backfill_from_table(tables)


def rebuild_rollup(warehouse: str) -> None:
    """Create or replace the rollup from all stored events. Pause the loader first."""
    with _warehouse(warehouse).claimed(needs_idle=True) as tables:
        rollup.attach(tables)
        rollup.rebuild_from_table(tables.minute_rollup, tables.events)


def repair_rollup(warehouse: str, as_of: datetime | None, days: int) -> None:
    """Repair the rollup's per-minute aggregates within the retention period. Pause the loader first."""
    since = retention.first_fully_retained_minute(as_of or now(), timedelta(days=days))
    with _warehouse(warehouse).claimed(needs_idle=True) as tables:
        rollup.repair(tables.minute_rollup, tables.events.read(), since).groupBy(
            "status"
        ).count().show()


def audit(warehouse: str) -> None:
    """Print the events table's files per month and its size per column."""
    table = _warehouse(warehouse).events
    storage.layout_audit(table).orderBy("event_month").show(
        len(table.partitions()), truncate=False
    )
    storage.column_footprint(table).orderBy("stored_bytes", ascending=False).show(
        truncate=False
    )


def unreferenced(warehouse: str) -> None:
    """List the directories that no table references. They can be deleted while no job is running."""
    for path in _warehouse(warehouse).unreferenced_paths():
        print(path)


def register(name: str, warehouse: str) -> None:
    """Register the events table's current snapshot in the catalog as an external table."""
    catalog.register_table(_warehouse(warehouse).events, name)


def plans() -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def run(
    plan: str, data: str, as_of: datetime | None, rows: int, save_to: str | None
) -> None:
    """Run a built-in plan and print its result."""
    plan_fn = all_plans()[plan]
    plan_kwargs = (
        {"as_of": as_of or now()}
        if "as_of" in inspect.signature(plan_fn).parameters
        else {}
    )
    result = plan_fn(build_session(), data, **plan_kwargs)
    if save_to:
        result = _warehouse(save_to).save(f"{plan}_result", result)
    result.show(rows, truncate=False)


def sql(file: str, data: str, as_of: datetime | None, rows: int) -> None:
    """Run a file of Spark SQL statements and print their results."""
    for result in run_script(
        _open_dataset(data), Path(file).read_text(encoding="utf-8"), as_of or now()
    ):
        if result.columns:
            result.show(rows, truncate=False)


COMMANDS = (
    ingest,
    health,
    watch,
    show,
    publish,
    load,
    merge,
    replay,
    expire,
    drop_month,
    drop_table,
    compact,
    attach_rollup,
    backfill_rollup,
    rebuild_rollup,
    repair_rollup,
    audit,
    unreferenced,
    register,
    plans,
    run,
    sql,
)


def _warehouse(path: str) -> Warehouse:
    return Warehouse(build_session(), path)


def _open_dataset(path: str) -> Dataset:
    return Dataset(build_session(), path)


def _print_orphan_files(table: Table) -> None:
    """Print orphan files for the operator to delete, since a run only deletes files that it wrote itself."""
    sizes = {
        path: Directory(table.spark, path).total_bytes()
        for path in table.unreferenced_paths()
    }
    if sizes:
        print(
            f"{sum(sizes.values())} bytes are no longer in the table but still on storage. Delete these:"
        )
    for path, size in sizes.items():
        print(f"{size}\t{path}")
