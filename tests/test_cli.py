"""End-to-end tests that run the CLI commands in typical workflow order."""

import signal

import pytest

from footfall import schema
from footfall.cli import main
from footfall.sources.catalog import unregister_table
from footfall.sources.topic import FolderTopic
from footfall.streaming.loader import Loader
from tests.support import (
    NOON,
    write_stream_file,
    make_event,
    list_data_files,
    message,
    payload_of,
    write_dataset,
)

EVENTS = [
    make_event("page_view", "2024-01-05"),
    make_event("purchase", "2024-04-05", price="12.50", country="NO"),
    make_event("purchase", "2024-05-05", price="7.25", country="NO"),
]
CORRECTION = dict(
    correction_id=1,
    partition_no=0,
    log_offset=7,
    corrected_at=NOON,
    payload=payload_of(make_event()),
)


@pytest.fixture
def footfall(spark, warehouse, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that captures output and expands DATA and TABLES to the export and warehouse paths."""
    messages = [message(EVENTS[1]), message(make_event("click", "2024-05-06"))]
    export_dir = write_dataset(
        tmp_path,
        web_events=EVENTS,
        topic_messages=messages,
        message_corrections=[CORRECTION],
    )
    placeholders = {"DATA": export_dir, "TABLES": warehouse.path}
    monkeypatch.setenv("FOOTFALL_TOPIC_FOLDER", str(tmp_path / "topic"))

    def run(command_line: str, status: int = 0) -> str:
        assert (
            main([placeholders.get(arg, arg) for arg in command_line.split()]) == status
        )
        return "".join(capsys.readouterr())

    return run


def test_publish_ingest_and_report_workflow(footfall, warehouse, tmp_path):
    assert "Sent 3 messages" in footfall("publish --data DATA")
    footfall("ingest --warehouse TABLES --with-rollup --drain")
    footfall("watch user_visits --warehouse TABLES --drain")
    (tmp_path / "mine.sql").write_text("SELECT sum(revenue) FROM minute_partials")

    assert "19.75" in footfall("run revenue_by_country --data TABLES --save-to TABLES")
    assert "86400" in footfall("run ingestion_lag --data TABLES --as-of 2024-05-06")
    assert "19.75" in footfall(f"sql {tmp_path / 'mine.sql'} --data TABLES")
    assert "12.50" in footfall("show user_visits --warehouse TABLES")
    assert "session_id" in footfall("audit --warehouse TABLES")


def test_bulk_load_maintenance_and_drop_workflow(spark, footfall, warehouse):
    assert "Inserted 3" in footfall("load --data DATA --warehouse TABLES")
    footfall("rebuild-rollup --warehouse TABLES")
    footfall("backfill-rollup --warehouse TABLES")
    assert "Inserted 1" in footfall("merge --data DATA --warehouse TABLES")
    assert "files_after" in footfall("compact --warehouse TABLES --report")
    footfall("compact --warehouse TABLES")
    (january_file,) = list_data_files(warehouse.events, 202401)
    assert f"\t{january_file.parent}\n" in footfall(
        "expire --warehouse TABLES --as-of 2024-05-10 --days 90"
    )
    footfall("drop-month 202404 --warehouse TABLES")

    assert "|orphan|    1|" in footfall(
        "repair-rollup --warehouse TABLES --as-of 2024-05-10"
    )
    assert sorted(warehouse.minute_rollup.partitions()) == [202401, 202405]
    footfall("register shop --warehouse TABLES")
    assert spark.table("shop").count() == 2
    unregister_table(spark, "shop")

    assert "still on storage" in footfall("drop-table --warehouse TABLES")
    assert "web_events/load=" in footfall("unreferenced --warehouse TABLES")
    assert "There is no table" in footfall("run landing_check --data TABLES", status=1)


def test_loader_reports_health_until_sigterm(spark, footfall, monkeypatch):
    original_health = Loader.health

    def health_with_sigterm(loader, as_of):
        signal.raise_signal(signal.SIGTERM)
        return original_health(loader, as_of)

    monkeypatch.setattr("footfall.cli.waiting._SECONDS_BETWEEN_REPORTS", 0)
    monkeypatch.setattr(Loader, "health", health_with_sigterm)
    footfall("publish --data DATA")

    assert "running" in footfall("ingest --warehouse TABLES")
    assert not spark.streams.active

    footfall("ingest --warehouse TABLES --drain")
    assert "|3 " in footfall("run landing_check --data TABLES")


def test_plans_run_on_loader_warehouse_without_export(footfall, tmp_path):
    write_stream_file(
        tmp_path / "topic",
        [message(EVENTS[1], offset=5), message("torn", offset=7)],
        schema.MESSAGE_SCHEMA,
    )
    footfall("ingest --warehouse TABLES --drain")
    footfall("attach-rollup --warehouse TABLES")
    write_stream_file(
        tmp_path / "topic", [message(EVENTS[2], offset=9)], schema.MESSAGE_SCHEMA
    )

    assert "|table_loader  |0           |8          |1     |" in footfall(
        "run consumer_lag --data TABLES"
    )
    assert "pending" in footfall("run delivery_audit --data TABLES")
    resumed_output = footfall(
        f"ingest --warehouse {tmp_path}/next --resume-from TABLES --drain"
    )
    assert "|1       |1     |0       |10 " in resumed_output
    footfall("backfill-rollup --warehouse TABLES")
    assert "1 messages are released, 0 quarantined" in footfall(
        "replay --data DATA --warehouse TABLES"
    )
    footfall(
        "ingest --warehouse TABLES --drain --upkeep-every 1 --days 30 --as-of 2024-05-10"
    )

    assert "stopped" in footfall("health --warehouse TABLES")
    assert "|2 " in footfall("run landing_check --data TABLES")
    rollup_output = footfall("run read_minute_rollup --data TABLES")
    assert "|1     |12.50" in rollup_output and "|1     |7.25" in rollup_output
    for plan in ("arrival_delay_profile", "event_quality_report", "dedupe_events"):
        footfall(f"run {plan} --data TABLES")


def test_table_schema_is_fixed_at_creation(footfall, warehouse, monkeypatch):
    footfall("publish --data DATA")
    monkeypatch.setenv(
        "FOOTFALL_COLUMNS", '[["country", "string"], ["app-build", "integer", -1]]'
    )
    footfall("ingest --warehouse TABLES --drain")

    assert sorted(map(tuple, warehouse.events.read().collect())) == [
        ("DE", -1),
        ("NO", -1),
        ("NO", -1),
    ]
    monkeypatch.setenv("FOOTFALL_COLUMNS", '[["country", "string"]]')
    assert "other columns" in footfall("ingest --warehouse TABLES --drain", status=1)
    monkeypatch.setenv("FOOTFALL_COLUMNS", '[["country", "text"]]')
    assert "The type of country" in footfall(
        "ingest --warehouse TABLES --drain", status=1
    )


def test_rejects_concurrent_writers_while_loader_is_running(
    footfall, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.loader.SECONDS_BETWEEN_SIGNS_OF_LIFE", 0.2)
    footfall("publish --data DATA")

    with Loader(warehouse, FolderTopic(str(tmp_path / "topic"))).caught_up():
        for command in ("expire", "compact", "ingest", "attach-rollup"):
            assert "Stop it first" in footfall(
                f"{command} --warehouse TABLES", status=1
            )

    footfall("compact --warehouse TABLES")


def test_rejects_concurrent_writers_while_command_is_running(
    footfall, warehouse, monkeypatch
):
    monkeypatch.setattr("footfall.sources.status.SECONDS_BETWEEN_SIGNS_OF_LIFE", 0.2)
    footfall("publish --data DATA")
    footfall("load --data DATA --warehouse TABLES")
    concurrent_commands = (
        "load --data DATA",
        "drop-month 202404",
        "rebuild-rollup",
        "ingest --drain",
    )
    outputs = []

    def run_concurrent_commands(table):
        outputs.extend(
            footfall(f"{command} --warehouse TABLES", status=1)
            for command in concurrent_commands
        )

    monkeypatch.setattr("footfall.upkeep.compaction.compact", run_concurrent_commands)
    footfall("compact --warehouse TABLES")

    assert ["Stop it first" in output for output in outputs] == [True] * len(
        concurrent_commands
    )
    assert warehouse.events.read().count() == len(EVENTS)


def test_failed_command_does_not_block_later_commands(footfall):
    assert "There is no table" in footfall("compact --warehouse TABLES", status=1)

    assert "Inserted 3" in footfall("load --data DATA --warehouse TABLES")


def test_missing_export_error_includes_file_name(footfall):
    assert "query_log.parquet" in footfall(
        "run workload_summary --data TABLES", status=1
    )


def test_publish_fails_without_topic_config(footfall, monkeypatch):
    monkeypatch.delenv("FOOTFALL_TOPIC_FOLDER")

    assert "brokers" in footfall("publish --data DATA", status=1)


def test_lists_plans_with_descriptions(footfall):
    assert "Count the events of each type." in footfall("plans")
