"""Tests for stored tables: file layout, column defaults, atomic commits and file cleanup."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from footfall.errors import TableError, ReconciliationError
from footfall.schema import LONG, TEXT, required_fields
from footfall.sources import catalog
from footfall.sources.dataset import Dataset
from footfall.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from footfall.sources.table import READER_GRACE_PERIOD, BatchId
from footfall.sources.warehouse import Warehouse
from footfall.upkeep.retention import drop_month
from tests.support import (
    make_event,
    list_data_files,
    make_df,
    sorted_event_ids,
    collect_rows,
    rows_of,
)


@pytest.fixture
def table(warehouse):
    return warehouse.events.create()


def reopen_events_table(warehouse):
    """Open the events table through a new `Warehouse` instance, simulating a separate run."""
    return Warehouse(warehouse.spark, warehouse.path).events


def test_files_are_partitioned_by_month_and_sorted(spark, table, sample_data):
    table.append(Dataset(spark, sample_data).events())

    assert len(table.partitions()) == 5
    for file in list_data_files(table):
        sort_keys = [
            (row["event_type"], row["country"], row["event_time"])
            for row in collect_rows(parquet.read_table(file))
        ]
        assert sort_keys == sorted(sort_keys)
        assert {f"event_month={time:%Y%m}" for *_, time in sort_keys} == {
            file.parent.name
        }


def test_create_preserves_existing_rows_and_drop_removes_them(spark, warehouse, table):
    table.append(make_df(spark, [make_event()]))
    assert reopen_events_table(warehouse).create().read().count() == 1

    table.drop()
    table.drop()

    assert not list_data_files(table)
    with pytest.raises(TableError):
        reopen_events_table(warehouse).read()
    assert table.create().read().isEmpty()


def test_missing_columns_and_nulls_are_filled_with_defaults(spark, table):
    table.append(
        make_df(spark, [make_event(price="5", referrer="x")])
        .drop("price")
        .withColumn("referrer", F.lit(None))
    )

    assert rows_of(table.read().select("referrer", "price")) == [("", Decimal("0.00"))]


def test_null_without_default_fails_entire_append(spark, table):
    df = make_df(spark, [make_event(url="/a"), make_event(url="/b")]).withColumn(
        "url", F.nullif("url", F.lit("/b"))
    )

    with pytest.raises(Exception, match="url must not be null"):
        table.append(df)
    assert table.read().isEmpty()


def test_append_is_idempotent_per_writer_and_batch(spark, warehouse, table):
    df = make_df(spark, [make_event()])
    for batch_id in [
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 0),
    ]:
        reopen_events_table(warehouse).append(df, batch_id)

    assert table.read().count() == 3


def test_rewrite_preserves_concurrent_append_and_conflicting_rewrite_fails(
    spark, warehouse, table
):
    old_event, new_event = make_event(), make_event()
    original_dirs = table.append(make_df(spark, [old_event]))
    first_rewrite = table.stage(table.read())
    second_rewrite = table.stage(table.read())
    reopen_events_table(warehouse).append(make_df(spark, [new_event]))

    table.publish(add=first_rewrite, retire=original_dirs)
    with pytest.raises(TableError):
        table.publish(add=second_rewrite, retire=original_dirs)

    assert sorted_event_ids(table.read()) == sorted_event_ids([old_event, new_event])


def test_audit_detects_missing_row(spark, table):
    df = make_df(spark, [make_event(), make_event()])

    with pytest.raises(ReconciliationError):
        table.audit(table.stage(df.limit(1)), df, F.count("*"))


def test_files_from_earlier_runs_and_external_files_are_listed_but_never_deleted(
    spark, warehouse, table
):
    table.append(
        make_df(spark, [make_event(when="2024-01-05"), make_event(when="2024-02-05")])
    )
    external_file = Path(table.path, "notes.txt")
    external_file.write_text("not the library's")
    files = list_data_files(table)

    drop_month(reopen_events_table(warehouse), 202401)
    assert warehouse.unreferenced_paths() == [
        str(file.parent) for file in list_data_files(table, 202401)
    ]

    reopen_events_table(warehouse).drop()
    assert len(warehouse.unreferenced_paths()) == 1
    assert list_data_files(table) == files
    assert external_file.exists()


def test_replaced_files_stay_readable_during_grace_period(spark, table):
    table.append(make_df(spark, [make_event()]))
    old_snapshot_df = table.read()
    table.replace(make_df(spark, [make_event()]))

    table.sweep(READER_GRACE_PERIOD)
    assert old_snapshot_df.count() == 1

    table.sweep()
    assert len(list_data_files(table)) == 1


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, warehouse):
    columns = required_fields(key=LONG, value=TEXT)
    keyed_table, expected = (
        KeyedTable(warehouse, "keyed", columns, ["key"], fold_after=3),
        {},
    )

    for batch_number, changes in enumerate(
        [{1: "a", 2: "a"}, {2: "b"}, {1: "gone"}, {3: "c"}, {1: "back", 3: "gone"}, {}]
    ):
        changes_df = make_df(
            spark,
            ({"key": key, "value": value} for key, value in changes.items()),
            columns,
        )
        keyed_table.upsert(
            changes_df.withColumn(TOMBSTONE_COLUMN, F.col("value") == "gone"),
            BatchId("writer", batch_number),
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert rows_of(keyed_table.read()) == sorted(expected.items())

    assert len(keyed_table.read().inputFiles()) < 8


def test_keyed_table_compaction_skips_large_base_files_and_other_partitions(
    spark, warehouse
):
    columns = required_fields(key=LONG, value=TEXT)
    keyed_table = KeyedTable(
        warehouse, "keyed", columns, ["key"], parts="key % 2", fold_after=4
    )
    keyed_table.upsert(
        spark.range(4000).selectExpr("id AS key", "sha1(string(id)) AS value"),
        BatchId("writer", 0),
    )
    base_files = set(keyed_table.read().inputFiles())

    for batch_number in range(1, 7):
        tombstone_df = make_df(
            spark, [{"key": 2 * batch_number, "value": ""}], columns
        ).withColumn(TOMBSTONE_COLUMN, F.lit(True))
        keyed_table.upsert(tombstone_df, BatchId("writer", batch_number))

    assert (
        base_files < set(keyed_table.read().inputFiles())
        and len(keyed_table.read().inputFiles()) <= 5
    )
    assert keyed_table.read().count() == 4000 - 6
    assert len(keyed_table.look_up(spark.range(1, 2).toDF("key")).inputFiles()) == 1


def test_catalog_table_exposes_only_published_rows(spark, table):
    retained_event = make_event(when="2024-02-05")
    table.append(make_df(spark, [make_event(when="2024-01-05"), retained_event]))
    table.stage(make_df(spark, [make_event()]))

    catalog.register_table(table, "shop_events")
    assert spark.table("shop_events").count() == 2
    assert "DEFAULT ''" in spark.sql("SHOW CREATE TABLE shop_events").first()[0]

    drop_month(table, 202401)
    catalog.register_table(table, "shop_events")
    assert sorted_event_ids(spark.table("shop_events")) == sorted_event_ids(
        [retained_event]
    )

    catalog.unregister_table(spark, "shop_events")
    assert not spark.catalog.tableExists("shop_events")
    assert sorted_event_ids(table.read()) == sorted_event_ids([retained_event])


def test_register_and_unregister_reject_managed_table_with_same_name(spark, table):
    spark.range(1).write.saveAsTable("somebody_elses")

    with pytest.raises(TableError):
        catalog.register_table(table, "somebody_elses")
    with pytest.raises(TableError):
        catalog.unregister_table(spark, "somebody_elses")
