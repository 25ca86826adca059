"""Tests that table maintenance jobs rewrite only the affected data, are crash-safe, and are idempotent."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from footfall import schema
from footfall.errors import ReconciliationError
from footfall.plans import tables
from footfall.reports.minutes import merge_partial_aggregates, aggregate_by_minute
from footfall.sources.dataset import Dataset
from footfall.upkeep import compaction, inserts, retention, rollup
from tests.support import (
    assert_same_rows,
    at,
    crash_when_publishing,
    make_event,
    list_data_files,
    make_df,
    sorted_event_ids,
    message,
    collect_rows,
    rows_of,
)

AS_OF = at("2024-05-10 18:00:00")
EXPIRED_EVENTS = [
    make_event(when="2024-01-31 23:59:59"),
    make_event(when="2024-02-10 18:00:00.999"),
]
RETAINED_EVENTS = [
    make_event(when="2024-02-10 18:00:01"),
    make_event(when="2024-03-01"),
    make_event("add_to_cart", "2024-04-02", price="2.50"),
]


@pytest.fixture
def table(spark, warehouse):
    inserts.insert_events(warehouse, make_df(spark, EXPIRED_EVENTS + RETAINED_EVENTS))
    return warehouse.events


def make_partial_aggregate(
    minute: str, event_count: int, event_type: str = "page_view"
) -> dict:
    return {
        "minute": at(minute),
        "event_type": event_type,
        "events": event_count,
        "revenue": Decimal(0),
    }


def test_expire_events_rewrites_only_boundary_partition(table):
    unaffected_files = list_data_files(table, 202403) | list_data_files(table, 202404)

    retention.expire_events(table, AS_OF)

    assert sorted_event_ids(
        row
        for file in list_data_files(table)
        for row in collect_rows(parquet.read_table(file))
    ) == sorted_event_ids(RETAINED_EVENTS)
    assert sorted_event_ids(table.read()) == sorted_event_ids(RETAINED_EVENTS)
    assert unaffected_files < list_data_files(table)

    manifest = table.manifest()
    retention.expire_events(table, AS_OF)
    assert table.manifest() == manifest


def test_expire_events_drops_empty_boundary_partition(table):
    retention.expire_events(table, at("2024-03-09"), timedelta(days=7))

    assert list(table.partitions()) == [202404]


def test_drop_month_leaves_other_partitions_unchanged(table):
    unaffected_files = list_data_files(table) - list_data_files(table, 202402)

    for month in (202402, 202402, 199901):
        retention.drop_month(table, month)

    assert list_data_files(table) == unaffected_files
    assert table.read().count() == 3


@pytest.mark.parametrize(
    "job", [compaction.compact, lambda table: retention.expire_events(table, AS_OF)]
)
def test_crash_before_commit_leaves_table_unchanged(spark, table, job):
    table.append(make_df(spark, RETAINED_EVENTS))

    with crash_when_publishing("web_events"):
        job(table)

    assert sorted_event_ids(table.read()) == sorted_event_ids(
        EXPIRED_EVENTS + RETAINED_EVENTS + RETAINED_EVENTS
    )


def test_compaction_merges_small_files_and_preserves_duplicates(spark, table):
    table.append(make_df(spark, RETAINED_EVENTS[1:]))
    january_files = list_data_files(table, 202401)

    report_df = tables.compact_and_report(table).filter("event_month > 202402")

    assert rows_of(report_df) == [(202403, 2, 1, 0, 2, 1), (202404, 2, 1, 5, 2, 1)]
    assert list_data_files(table, 202401) == january_files
    compacted_files = list_data_files(table)
    compaction.compact(table)
    assert list_data_files(table) == compacted_files


def test_compaction_writes_sorted_files_with_non_overlapping_key_ranges(
    spark, warehouse, sample_data
):
    events_df = (
        Dataset(spark, sample_data)
        .events()
        .filter("month(event_time) = 3")
        .select(*schema.EVENT_COLUMNS)
    )
    table = warehouse.events.create()
    table.append(events_df.repartition(12))

    compaction.compact(table, target_bytes=80_000)

    rows_by_file = [
        collect_rows(parquet.read_table(file))
        for file in sorted(list_data_files(table))
    ]
    sort_keys = [
        (row["event_type"], row["country"], row["event_time"])
        for rows in rows_by_file
        for row in rows
    ]
    assert 1 < len(rows_by_file) < 12
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(table.read().drop("event_month"), events_df)


def test_compaction_skips_large_files_and_merges_small_files_from_same_append(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("footfall.sources.table.SMALL_FILE_BYTES", 8000)
    events = [
        make_event(url=uuid.uuid4().hex, user_id=partition_id)
        for partition_id in [0, 1] * 1000 + [2, 3]
    ]
    table = warehouse.events.create()
    table.append(
        make_df(spark, events).repartitionById(4, F.col("user_id").cast("int"))
    )
    large_files = {
        file for file in list_data_files(table) if file.stat().st_size >= 8000
    }
    assert (len(large_files), len(list_data_files(table))) == (2, 4)

    compaction.compact(table)

    assert large_files < list_data_files(table) and len(list_data_files(table)) == 3
    assert sorted_event_ids(table.read()) == sorted_event_ids(events)


def test_merge_inserts_earliest_message_exactly_once_after_crash(
    spark, warehouse, table
):
    new_event = make_event(url="/first")
    messages = [
        message(RETAINED_EVENTS[0]),
        message(new_event | {"url": "/second"}, appended_at=AS_OF),
        message(new_event, partition=5),
    ]
    messages_df = make_df(spark, messages, schema.MESSAGE_SCHEMA)

    with crash_when_publishing("web_events"):
        inserts.merge_missing_events(warehouse, messages_df)

    assert rows_of(
        inserts.merge_missing_events(warehouse, messages_df).select("url")
    ) == [("/first",)]
    assert inserts.merge_missing_events(warehouse, messages_df).isEmpty()
    assert sorted_event_ids(table.read()) == sorted_event_ids(
        [*EXPIRED_EVENTS, *RETAINED_EVENTS, new_event]
    )


def test_rollup_includes_existing_new_and_expired_events(spark, warehouse, table):
    rollup.enable_rollup(warehouse)
    inserts.insert_events(warehouse, make_df(spark, RETAINED_EVENTS))
    retention.expire_events(table, AS_OF)
    rollup.enable_rollup(warehouse)

    assert_same_rows(
        merge_partial_aggregates(warehouse.minute_rollup.read()),
        aggregate_by_minute(
            make_df(spark, EXPIRED_EVENTS + RETAINED_EVENTS + RETAINED_EVENTS)
        ),
    )
    rollup.validate_against_stored_events(warehouse)

    table.append(make_df(spark, RETAINED_EVENTS))
    with pytest.raises(ReconciliationError):
        rollup.validate_against_stored_events(warehouse)


def test_backfill_filters_by_insert_time_and_is_idempotent(spark, warehouse):
    rollup_table = warehouse.minute_rollup.create()
    events_df = make_df(
        spark,
        [
            make_event(when="2024-03-01"),
            make_event(when="2024-03-01", inserted_at=at("2024-04-01")),
        ],
    )

    for after_commit in (False, True):
        with crash_when_publishing("minute_rollup", after_commit):
            rollup.backfill(rollup_table, events_df, at("2024-04-01"))
    rollup.backfill(rollup_table, events_df, at("2024-04-01"))

    assert rows_of(rollup_table.read().select("events")) == [(1,)]


def test_rollup_compaction_preserves_totals_after_crash(spark, warehouse):
    rollup_table = warehouse.minute_rollup.create()
    rollup_table.append(
        make_df(
            spark,
            [make_partial_aggregate("2024-03-01", 2)] * 2
            + [make_partial_aggregate("2024-03-02", 0)],
            schema.MINUTE_TOTAL_SCHEMA,
        )
    )

    with crash_when_publishing("minute_rollup"):
        rollup.compact(rollup_table)
    assert rollup_table.read().count() == 3

    for _ in range(2):
        rollup.compact(rollup_table)
        assert rows_of(rollup_table.read().select("events")) == [(0,), (4,)]


def test_repair_preserves_minutes_before_cutoff_and_consistent_partitions(
    spark, warehouse
):
    rollup_table = warehouse.minute_rollup.create()
    events_df = make_df(spark, RETAINED_EVENTS)
    partial_aggregates = [
        make_partial_aggregate("2024-02-10 18:00", 9),
        make_partial_aggregate("2024-02-20", 1),
        make_partial_aggregate("2024-03-01", 1),
    ]
    rollup_table.append(make_df(spark, partial_aggregates, schema.MINUTE_TOTAL_SCHEMA))
    march_files = list_data_files(rollup_table, 202403)
    cutoff = retention.first_fully_retained_minute(AS_OF)

    assert rows_of(rollup.repair(rollup_table, events_df, cutoff).select("status")) == [
        ("missing",),
        ("orphan",),
    ]

    assert rows_of(rollup_table.read().select("event_month", "events")) == [
        (202402, 9),
        (202403, 1),
        (202404, 1),
    ]
    assert list_data_files(rollup_table, 202403) == march_files
    manifest = rollup_table.manifest()
    assert rollup.repair(rollup_table, events_df, cutoff).isEmpty()
    assert rollup_table.manifest() == manifest
