"""Tests that the storage reports match the files on disk."""

from collections import Counter

import pytest
from pyarrow import parquet

from footfall import schema
from footfall.plans import tables
from footfall.reports import storage
from footfall.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_rows,
    rows_of,
    run_sql,
)


@pytest.fixture
def table(spark, warehouse, awkward_data):
    events_df = Dataset(spark, awkward_data).events()
    table = warehouse.events.create()
    table.append(events_df)
    table.append(events_df.filter("month(event_time) = 5"))
    return table


def test_layout_audit_measures_every_file(table):
    expected = []
    for month in sorted(table.partitions()):
        files = list_data_files(table, month)
        row_count = sum(parquet.read_metadata(f).num_rows for f in files)
        total_bytes = sum(f.stat().st_size for f in files)
        expected.append(
            (month, row_count, len(files), total_bytes, len(files), month == 202405)
        )

    assert rows_of(storage.layout_audit(table)) == expected
    assert (
        storage.layout_audit(table, small_file_bytes=1)
        .filter("needs_compaction")
        .isEmpty()
    )


def test_column_sizes_are_summed_across_all_parquet_footers(table):
    column_sizes = Counter()
    for file in list_data_files(table):
        for row_group in parquet.read_metadata(file).to_dict()["row_groups"]:
            column_sizes.update(
                {
                    chunk["path_in_schema"]: chunk["total_compressed_size"]
                    for chunk in row_group["columns"]
                }
            )
    del column_sizes[table.spec.stamp]

    assert rows_of(
        storage.column_footprint(table).select(
            "column_name", "stored_bytes", "stored_share"
        )
    ) == [
        (name, size, pytest.approx(size / column_sizes.total()))
        for name, size in sorted(column_sizes.items())
    ]


def test_raw_size_is_utf8_length_for_strings_and_eight_bytes_otherwise(spark, data_dir):
    events = collect_rows(run_sql(data_dir, "FROM web_events"))

    assert dict(
        rows_of(
            tables.column_footprint(spark, data_dir).select("column_name", "raw_bytes")
        )
    ) == {
        name: sum(
            len(row[name].encode()) if isinstance(row[name], str) else 8
            for row in events
        )
        for name in schema.EVENT_COLUMNS
    }


def test_layout_audit_counts_all_rows_of_table_loaded_in_batches(spark, data_dir):
    monthly_counts_sql = "SELECT strftime(event_time, '%Y%m')::INTEGER, count(*) FROM web_events GROUP BY 1"
    audit_df = tables.layout_audit(spark, data_dir)

    assert_same_rows(
        audit_df.select("event_month", "total_rows"),
        run_sql(data_dir, monthly_counts_sql),
    )


def test_bytes_per_event(spark, data_dir):
    counts_sql = "SELECT count(payload), coalesce(sum(strlen(payload)), 0)::BIGINT, (SELECT count(*) FROM web_events)"
    [(message_count, wire_bytes, row_count)] = rows_of(
        run_sql(data_dir, f"{counts_sql} FROM topic_messages")
    )
    [metrics] = collect_rows(tables.bytes_per_event(spark, data_dir))

    assert (
        metrics["messages"],
        metrics["replicated_bytes"],
        metrics["stored_rows"],
    ) == (message_count, 3 * wire_bytes, row_count)
    assert metrics["wire_bytes_per_event"] == (
        wire_bytes / message_count if message_count else None
    )
    assert metrics["stored_bytes_per_event"] == (
        metrics["stored_bytes"] / row_count if row_count else None
    )
