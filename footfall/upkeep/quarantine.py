"""Replay of quarantined messages after their producers submit corrected payloads.

A replay first records which correction releases which message. That record is then applied idempotently to the
events table, the rollup and the quarantine table, so an interrupted replay is completed by the next one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.reports.minutes import aggregate_by_minute
from footfall.schema import EVENT_COLUMNS
from footfall.scratch import materialize
from footfall.sources.messages import filter_valid_messages, decode_messages
from footfall.sources.table import BatchId
from footfall.sources.warehouse import Warehouse

_MESSAGE_KEY_COLUMNS = ["partition_no", "log_offset"]
_REPLAY_WRITER_ID = "quarantine replay"


def replay_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Load each quarantined message's earliest valid correction as an event. Messages without one stay quarantined."""
    releases = warehouse.releases.create()
    _finish_last_replay(warehouse)

    event_columns = warehouse.events.spec.columns.names
    valid_corrections = filter_valid_messages(
        decode_messages(corrections, warehouse.event_fields)
    )
    earliest_correction = F.min_by(
        F.struct("correction_id", *event_columns),
        F.struct("corrected_at", "correction_id"),
    ).alias("first")
    new_releases = (
        valid_corrections.groupBy(_MESSAGE_KEY_COLUMNS)
        .agg(earliest_correction)
        .join(warehouse.quarantine.read(), _MESSAGE_KEY_COLUMNS, "left_semi")
    )
    new_releases = materialize(new_releases.select(*_MESSAGE_KEY_COLUMNS, "first.*"))
    if not new_releases.isEmpty():
        batch = BatchId(_REPLAY_WRITER_ID, _get_last_replay_batch(warehouse).number + 1)
        releases.append(
            new_releases.withColumn("replay_no", F.lit(batch.number)), batch
        )
        _finish_last_replay(warehouse)


def get_replay_outcomes(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Return every message that was ever quarantined, with its `status`: loaded, still_invalid or uncorrected.

    Loaded messages also have the `correction_id` that released them, the event columns, and `stored_rows`, the
    number of rows in the events table with that `event_id`.
    """
    row_counts = (
        warehouse.events.read()
        .groupBy("event_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    loaded = (
        warehouse.releases.read()
        .join(row_counts, "event_id", "left")
        .fillna(0, "stored_rows")
    )
    corrected_keys = corrections.select(
        *_MESSAGE_KEY_COLUMNS, F.lit("still_invalid").alias("status")
    ).distinct()
    quarantined = (
        warehouse.quarantine.read()
        .select(_MESSAGE_KEY_COLUMNS)
        .join(corrected_keys, _MESSAGE_KEY_COLUMNS, "left")
        .fillna("uncorrected")
    )
    messages = loaded.withColumn("status", F.lit("loaded")).unionByName(
        quarantined, allowMissingColumns=True
    )
    return messages.select(
        *_MESSAGE_KEY_COLUMNS, "status", "correction_id", *EVENT_COLUMNS, "stored_rows"
    )


def _get_last_replay_batch(warehouse: Warehouse) -> BatchId:
    return BatchId(
        _REPLAY_WRITER_ID,
        warehouse.releases.manifest().batches.get(_REPLAY_WRITER_ID, -1),
    )


def _finish_last_replay(warehouse: Warehouse) -> None:
    batch = _get_last_replay_batch(warehouse)
    quarantine = warehouse.quarantine
    if quarantine.holds(batch):
        return
    released_events = warehouse.releases.read().filter(
        F.col("replay_no") == batch.number
    )
    warehouse.events.append(released_events, batch)
    if warehouse.inserts_feed_rollup():
        warehouse.minute_rollup.append(aggregate_by_minute(released_events), batch)
    quarantine.replace(
        quarantine.read().join(released_events, _MESSAGE_KEY_COLUMNS, "left_anti"),
        batch,
    )
    quarantine.sweep()
