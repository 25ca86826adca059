"""Streaming ingestion of a topic's JSON messages into the warehouse tables."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.errors import TableError
from footfall.functions.times import month_key
from footfall.reports.loading import aggregate_ledger_entries, loader_health
from footfall.reports.minutes import aggregate_by_minute
from footfall.scratch import cached
from footfall.sources.files import Directory
from footfall.sources.messages import (
    filter_valid_messages,
    decode_messages,
    filter_invalid_messages,
)
from footfall.sources.status import (
    FAILED,
    RUNNING,
    SECONDS_BETWEEN_SIGNS_OF_LIFE,
    STOPPED,
    JobStatus,
    StatusWriter,
    is_alive,
)
from footfall.sources.table import BatchId
from footfall.sources.topic import (
    BEGINNING,
    FolderTopic,
    StartingOffsets,
    Topic,
    build_offsets_map,
)
from footfall.sources.warehouse import LOADER, Warehouse
from footfall.streaming.jobs import append_batch, start_job, get_writer_id
from footfall.upkeep.routine import TableMaintenance

_MAX_ERROR_CHARACTERS = 2000


class Loader:
    """Writes valid messages to the events table and invalid ones to the quarantine table.

    Each batch is also added to the minute rollup, if the warehouse has one, and recorded in a ledger that tracks the
    offsets of the topic's consumer group. There is no watermark: historical data arrives days out of order and none
    of it may be dropped. Writes to each table are idempotent per batch, so stopping at any point, even between two
    tables, neither loses nor duplicates data. The loader writes status heartbeats to the warehouse, even while idle.

    `start` only applies the first time a loader with this `name` runs on the warehouse.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        topic: Topic,
        start: StartingOffsets = BEGINNING,
        name: str = LOADER,
        upkeep: TableMaintenance | None = None,
    ):
        self._warehouse = warehouse
        self._topic = topic
        self._start = start
        self._name = name
        self._upkeep = upkeep
        self._query: StreamingQuery | None = None
        self._reporter: threading.Thread | None = None

    def run(self, every: timedelta | None = timedelta(seconds=10)) -> StreamingQuery:
        """Create any missing tables and start the streaming query, which runs in the background until stopped."""
        warehouse = self._warehouse
        warehouse.require_safe_to_write()
        if is_alive(warehouse.spark, warehouse.status_path(self._name)):
            raise TableError(
                f"The job {self._name} is already running on {warehouse.path}."
            )
        for table in (warehouse.events, warehouse.quarantine, warehouse.load_ledger):
            table.create()
        status_writer = StatusWriter(warehouse.spark, warehouse.status_path(self._name))
        status_writer.report(self._status(RUNNING))
        try:
            self._query = self._start_query(every)
        except Exception as error:
            status_writer.report(self._status(FAILED, error))
            raise
        self._reporter = threading.Thread(
            target=self._keep_reporting, args=(self._query, status_writer), daemon=True
        )
        self._reporter.start()
        return self._query

    def drain(self) -> None:
        """Load the topic's backlog in batches of bounded size, run any configured table maintenance, and return."""
        try:
            self.run(every=None).awaitTermination()
        finally:
            self.stop()
        if self._upkeep:
            self._upkeep.run_and_check(self._warehouse)

    @contextmanager
    def caught_up(self) -> Iterator[None]:
        """Run batches back to back and yield once all available messages are processed. Stop the query on exit."""
        try:
            self.run(every=timedelta(0)).processAllAvailable()
            yield
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the query if it is still running and wait until its final status is written."""
        if self._query:
            self._query.stop()
            self._reporter.join()

    def progress(self) -> DataFrame:
        """Return the ledger totals for everything loaded so far. See `aggregate_ledger_entries`."""
        return aggregate_ledger_entries(self._warehouse.load_ledger.read())

    def health(self, as_of: datetime) -> DataFrame:
        """Return the `loader_health` report for this job."""
        if self._query and not self._query.isActive:
            self.stop()
        return loader_health(self._warehouse, as_of, self._name)

    def _start_query(self, every: timedelta | None) -> StreamingQuery:
        warehouse = self._warehouse
        checkpoint_path = self._warehouse.checkpoint_path(self._name)
        messages = self._topic.read_stream(
            warehouse.spark, checkpoint_path, self._start
        )
        if isinstance(self._start, Mapping):
            self._commit_start(
                self._start, get_writer_id(warehouse.spark, checkpoint_path)
            )
        # Only rejected payloads are needed downstream; keeping the rest would more than double the cached batch size.
        decoded = decode_messages(messages, warehouse.event_fields).drop(
            "msg_key", "appended_at"
        )
        decoded = decoded.withColumn(
            "payload", F.when(F.isnotnull("reason"), F.col("payload"))
        )
        return start_job(decoded, self._store, checkpoint_path, every)

    def _commit_start(self, offsets: Mapping[int, int], writer_id: str) -> None:
        """Commit the starting offsets to the ledger so that a later loader also skips idle partitions' history."""
        ledger = self._warehouse.load_ledger
        if not ledger.holds(BatchId(writer_id, 0)):
            entries = ledger.spark.range(1).select(
                F.explode(build_offsets_map(offsets)).alias(
                    "partition_no", "next_offset"
                )
            )
            ledger.append(
                entries.withColumn("consumer_group", F.lit(self._topic.group)),
                BatchId(f"{writer_id} start", 0),
            )

    def _store(self, decoded: DataFrame, batch: BatchId) -> None:
        warehouse = self._warehouse
        spec = self._warehouse.events.spec
        with cached(decoded):
            events = filter_valid_messages(decoded)
            # Range partitioning on the sort key splits a large month evenly without writing one file per task for
            # every small month.
            month_columns = [month_key(spec.month_from)] if spec.month_from else []
            outputs = {
                warehouse.events: events.repartitionByRange(
                    *month_columns, *spec.sort_by, "log_offset"
                ),
                warehouse.quarantine: filter_invalid_messages(decoded).hint(
                    "rebalance"
                ),
            }
            if warehouse.inserts_feed_rollup():
                outputs[warehouse.minute_rollup] = aggregate_by_minute(events)
            # Commit the ledger last so that it never shows an offset whose rows have not been written yet.
            consumer_columns = {
                "consumer_group": F.lit(self._topic.group),
                "member_name": F.lit(batch.writer),
            }
            entries = aggregate_ledger_entries(
                _build_ledger_entries(decoded, spec.month_from)
            ).withColumns(consumer_columns)
            append_batch(outputs | {warehouse.load_ledger: entries}, batch)
        if self._upkeep and (batch.number + 1) % self._upkeep.every_batches == 0:
            self._upkeep.run(warehouse)

    def _keep_reporting(
        self, query: StreamingQuery, status_writer: StatusWriter
    ) -> None:
        try:
            while not query.awaitTermination(SECONDS_BETWEEN_SIGNS_OF_LIFE):
                status_writer.report_if_possible(self._status(RUNNING))
        except StreamingQueryException as error:
            status_writer.report(self._status(FAILED, error))
        else:
            status_writer.report(self._status(STOPPED))

    def _status(self, state: str, error: Exception | None = None) -> JobStatus:
        topic = self._topic
        error_message = (
            error
            and topic.without_secrets(_format_error_chain(error))[
                :_MAX_ERROR_CHARACTERS
            ]
        )
        folder_uri = (
            Directory(self._warehouse.spark, topic.path).uri
            if isinstance(topic, FolderTopic)
            else None
        )
        return JobStatus(state, topic.describe(), error_message, folder_uri)


def _format_error_chain(error: Exception) -> str:
    """Return the messages of the error and its causes, without stack frames or the query plan that Spark appends."""
    lines = f"{type(error).__name__}: {error}".partition("=== Streaming Query ===")[
        0
    ].splitlines()
    return "\n".join(dict.fromkeys(line for line in lines if line[:1].strip()))


def _build_ledger_entries(decoded: DataFrame, time_column: str | None) -> DataFrame:
    is_valid = F.isnull("reason")
    event_time = F.when(is_valid, F.col(time_column) if time_column else None).cast(
        "timestamp"
    )
    return decoded.select(
        "partition_no",
        F.lit(1).alias("messages"),
        is_valid.cast("int").alias("stored"),
        (~is_valid).cast("int").alias("rejected"),
        (F.col("log_offset") + 1).alias("next_offset"),
        event_time.alias("earliest_event"),
        event_time.alias("latest_event"),
    )
