"""Tests that the loader stores every message exactly once, regardless of start position or failure point."""

import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall import schema
from footfall.reports.loading import loader_health
from footfall.reports.minutes import merge_partial_aggregates, aggregate_by_minute
from footfall.sources.status import RUNNING, JobStatus, StatusWriter
from footfall.sources.topic import (
    LATEST,
    BrokerTopic,
    FolderTopic,
    get_committed_offsets,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.loader import Loader
from footfall.upkeep import compaction, inserts, quarantine, rollup
from tests.support import (
    NOON,
    assert_same_rows,
    crash_when_publishing,
    write_stream_file,
    make_event,
    list_data_files,
    make_df,
    sorted_event_ids,
    message,
    payload_of,
    rows_of,
)


@pytest.fixture
def send(tmp_path):
    """Return a function that writes messages to the topic as one file, which is read as one micro-batch."""
    return lambda *messages: write_stream_file(
        tmp_path / "topic", messages, schema.MESSAGE_SCHEMA
    )


@pytest.fixture
def new_loader(spark, warehouse, tmp_path):
    """Return a factory for loaders that share only storage with earlier instances, simulating a restart."""
    topic = FolderTopic(str(tmp_path / "topic"), files_per_batch=1)
    return lambda **options: Loader(Warehouse(spark, warehouse.path), topic, **options)


@pytest.mark.parametrize(
    "table_name, after",
    [
        ("web_events", False),
        ("quarantine", False),
        ("minute_rollup", False),
        ("load_ledger", True),
    ],
)
def test_crash_between_table_commits_causes_no_loss_or_duplicates(
    spark, warehouse, send, new_loader, table_name, after
):
    events = [
        make_event("purchase", "2024-05-01", price="3"),
        make_event(when="2019-01-01"),
        make_event(when="2024-05-01"),
    ]
    rollup.enable_rollup(warehouse)
    send(message(events[0]), message(events[0]), message("not an event"))
    with crash_when_publishing(table_name, after):
        new_loader().drain()

    send(message(events[1]), message(events[2]), message(None))
    new_loader().drain()

    assert sorted_event_ids(warehouse.events.read()) == sorted_event_ids(
        [events[0], *events]
    )
    assert_same_rows(
        merge_partial_aggregates(warehouse.minute_rollup.read()),
        aggregate_by_minute(make_df(spark, [events[0], *events])),
    )
    assert warehouse.quarantine.read().count() == 2
    assert rows_of(
        new_loader().progress().select("messages", "stored", "rejected")
    ) == [(6, 4, 2)]


def test_batch_retry_is_idempotent_after_compaction_and_rollup_rebuild(
    warehouse, send, new_loader
):
    send(message(make_event()))
    new_loader().drain()
    send(message(make_event()))
    with crash_when_publishing("web_events", after=True):
        new_loader().drain()

    compaction.compact(warehouse.events)
    rollup.enable_rollup(warehouse)
    new_loader().drain()

    assert warehouse.events.read().count() == 2
    rollup.validate_partials(warehouse.events.read(), warehouse.minute_rollup.read())


def test_start_at_latest_skips_only_messages_present_on_first_run(
    warehouse, send, new_loader
):
    send(message(make_event(), offset=10))
    new_loader(start=LATEST).drain()
    new_events = [make_event(), make_event(), make_event(when="2001-01-01")]
    send(
        message(new_events[0], offset=11),
        message(new_events[1], partition=1, offset=0),
        message(new_events[2], offset=5, appended_at=NOON + timedelta(seconds=1)),
    )

    new_loader(start=LATEST).drain()

    assert sorted_event_ids(warehouse.events.read()) == sorted_event_ids(new_events)


def test_starting_offsets_apply_per_partition_and_rerun_is_idempotent(
    warehouse, send, new_loader
):
    unread_events = [make_event(), make_event()]
    send(
        message(make_event(), offset=4),
        message(unread_events[0], offset=5),
        message(unread_events[1], partition=1, offset=0),
    )

    for _ in range(2):
        new_loader(start={0: 5}).drain()

    assert sorted_event_ids(warehouse.events.read()) == sorted_event_ids(unread_events)
    assert rows_of(new_loader().progress().select("partition_no", "next_offset")) == [
        (0, 6),
        (1, 1),
    ]


def test_loads_extreme_event_timestamps(warehouse, send, new_loader):
    events = [
        make_event(when="1000-01-01"),
        make_event(when="1582-10-10"),
        make_event(when="9999-12-31 23:59:59.999"),
    ]
    send(*map(message, events))

    new_loader().drain()

    assert rows_of(warehouse.events.read().select("event_time")) == [
        (row["event_time"],) for row in events
    ]


def test_long_running_loader_compacts_its_small_files(
    warehouse, send, new_loader, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.jobs.BATCHES_BETWEEN_COMPACTIONS", 3)
    for _ in range(3):
        send(message(make_event()), message(""))

    new_loader().drain()

    for table in (warehouse.events, warehouse.quarantine, warehouse.load_ledger):
        assert (table.read().count(), len(table.read().inputFiles())) == (3, 1)


def test_health_reports_running_stopped_and_failed_states(send, new_loader):
    loader = new_loader()
    as_of = NOON + timedelta(seconds=30)
    send(message(make_event(when=0.9)), message("{}"))

    with loader.caught_up():
        health = loader.health(as_of).first()
    assert (
        health.state,
        health.messages_read,
        health.rows_stored,
        health.seconds_behind,
    ) == ("running", 2, 1, 30)
    assert "topic" in health.source
    assert loader.health(as_of).first().state == "stopped"

    send(message(make_event()))
    with crash_when_publishing("web_events"):
        loader.drain()
    assert loader.health(as_of).first().state == "failed"
    assert "staged crash" in loader.health(as_of).first().error


def test_health_is_running_when_idle_and_failed_after_heartbeat_timeout(
    spark, warehouse, send, new_loader, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.loader.SECONDS_BETWEEN_SIGNS_OF_LIFE", 0.1)
    send(message(make_event()))

    def get_health(after_seconds: float):
        time.sleep(after_seconds)
        return loader_health(
            warehouse, NOON, max_silence=timedelta(seconds=after_seconds)
        ).first()

    with new_loader().caught_up():
        assert get_health(after_seconds=2).state == "running"

    StatusWriter(spark, warehouse.status_path("loader")).report(JobStatus(RUNNING))
    stale_health = get_health(after_seconds=0.1)
    assert stale_health.state == "failed" and "No sign of life" in stale_health.error


def test_restart_waits_for_heartbeat_timeout_after_unclean_shutdown(
    spark, warehouse, send, new_loader, monkeypatch
):
    monkeypatch.setattr("footfall.sources.status.MAX_SILENCE", timedelta(seconds=1))
    send(message(make_event()))
    StatusWriter(spark, warehouse.status_path("loader")).report(JobStatus(RUNNING))

    new_loader().drain()

    assert (warehouse.events.read().count(), warehouse.job_status().state) == (
        1,
        "stopped",
    )


def test_password_is_redacted_from_recorded_error(warehouse, monkeypatch):
    # These are dummy credentials.
    topic = BrokerTopic("broker.example.com:9092", "events", "loader", 'open"sesame')

    def raise_with_credentials(topic, *_):
        raise ValueError(
            f"Bad options: {topic.reader_options()['kafka.sasl.jaas.config']} and {topic.password}"
        )

    monkeypatch.setattr(BrokerTopic, "read_stream", raise_with_credentials)
    with pytest.raises(ValueError):
        Loader(warehouse, topic).run()

    status = warehouse.job_status()
    assert (
        status.state == "failed"
        and "Bad options" in status.error
        and "sesame" not in repr(status)
    )


def test_committed_offsets_are_monotonic_and_include_idle_partitions(
    warehouse, send, new_loader
):
    send(message(make_event(), offset=20))
    send(message("read later, at a lower offset", offset=10))
    new_loader(start={0: 5, 3: 70}).drain()
    send(message(make_event(), offset=30))
    with crash_when_publishing("quarantine"):
        new_loader(start={0: 5, 3: 70}).drain()

    assert get_committed_offsets(warehouse.commits(), "table_loader") == {0: 21, 3: 70}


def test_insert_times_survive_compaction_and_bound_the_backfill(
    warehouse, send, new_loader
):
    send(message(make_event()))
    with crash_when_publishing("web_events", after=True):
        new_loader().drain()
    rollup.attach(warehouse)
    send(message(make_event(when=-3600)))
    new_loader().drain()
    insert_times = rows_of(warehouse.events.read(stamped=True).select("inserted_at"))

    compaction.compact(warehouse.events)
    for _ in range(2):
        rollup.backfill_from_table(warehouse)

    assert (
        rows_of(warehouse.events.read(stamped=True).select("inserted_at"))
        == insert_times
    )
    assert insert_times[0] < (warehouse.minute_rollup.created_at(),) < insert_times[1]
    rollup.validate_partials(warehouse.events.read(), warehouse.minute_rollup.read())


def test_loader_compaction_skips_bulk_loaded_files(
    spark, warehouse, send, new_loader, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.jobs.BATCHES_BETWEEN_COMPACTIONS", 2)
    inserts.insert_events(warehouse, make_df(spark, [make_event()]))
    bulk_files = list_data_files(warehouse.events)
    for _ in range(2):
        send(message(make_event()))

    new_loader().drain()

    assert len(warehouse.events.read().inputFiles()) == len(bulk_files) + 1
    assert (
        not warehouse.events.read()
        .filter(F.col("_metadata.file_name") == bulk_files.pop().name)
        .isEmpty()
    )


def test_starting_a_stream_leaves_session_config_unchanged(spark, send, new_loader):
    send(message(make_event()))

    new_loader().drain()

    assert not [
        name for name in spark.conf.getAll if name.startswith("spark.sql.streaming.")
    ]


def test_quarantine_replay_is_exactly_once_despite_crash_at_each_table(
    spark, warehouse, send, new_loader
):
    stored_event = make_event()
    first_event = make_event(url="/first")
    second_event = make_event(url="/second")
    rollup.enable_rollup(warehouse)
    send(
        message(stored_event, offset=0),
        *(message("torn", offset=offset) for offset in (1, 2, 3)),
    )
    new_loader().drain()
    correction_specs = [
        (9, 0, 0, second_event),
        (8, 1, 0, None),
        (7, 1, 1, second_event),
        (6, 1, 1, first_event),
        (5, 1, 2, second_event),
    ]
    correction_specs.append((4, 2, 0, None))
    rows = [
        dict(
            correction_id=correction_id,
            partition_no=0,
            log_offset=offset,
            corrected_at=NOON + timedelta(hours=hours),
        )
        | {"payload": event and payload_of(event)}
        for correction_id, offset, hours, event in correction_specs * 2
    ]
    corrections_df = make_df(spark, rows, schema.MESSAGE_CORRECTION_SCHEMA)

    for table_name in (
        "quarantine_releases",
        "web_events",
        "minute_rollup",
        "quarantine",
    ):
        with crash_when_publishing(table_name):
            quarantine.replay_corrections(warehouse, corrections_df)
    for _ in range(2):
        quarantine.replay_corrections(warehouse, corrections_df)

    outcomes_df = quarantine.get_replay_outcomes(warehouse, corrections_df).select(
        "log_offset", "status", "correction_id"
    )
    assert rows_of(outcomes_df) == [
        (1, "loaded", 6),
        (2, "still_invalid", None),
        (3, "uncorrected", None),
    ]
    assert sorted_event_ids(warehouse.events.read()) == sorted_event_ids(
        [stored_event, first_event]
    )
    rollup.validate_partials(warehouse.events.read(), warehouse.minute_rollup.read())
