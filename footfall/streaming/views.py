"""Materialized views that are updated incrementally from a stream of events.

No view uses a watermark. Late events are never dropped, so results do not depend on arrival order, batch sizes
or restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.errors import TableError
from footfall.functions.measures import is_purchase, money_sum
from footfall.functions.sketches import hll_sketch
from footfall.functions.times import month_key, now
from footfall.operators.skew import is_broadcastable
from footfall.reports.audience import latest_user_activity
from footfall.reports.minutes import merge_partial_aggregates, aggregate_by_minute
from footfall.reports.traffic import hourly_counts, traffic_alerts
from footfall.schema import (
    DOUBLE,
    EVENT_COLUMNS,
    LONG,
    MONEY,
    TEXT,
    TIME,
    required_fields,
)
from footfall.scratch import cached
from footfall.sources.keyed_table import KeyedTable
from footfall.sources.table import (
    MONTH_COLUMN,
    READER_GRACE_PERIOD,
    BatchId,
    Table,
    TableSpec,
    day_partition_expr,
)
from footfall.sources.warehouse import EVENTS_SPEC, FED_BY_VIEW, Warehouse
from footfall.streaming.jobs import append_batch, start_job


class MaterializedView(ABC):
    """A query result kept up to date in the warehouse table `name`, which is created if it does not exist."""

    name: str
    _output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._result = self._open_result()

    def follow(
        self, events: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that updates the view. See `start_job` for `every`."""
        checkpoint_path = self._warehouse.checkpoint_path(self.name)
        return start_job(
            self._changes(events),
            self._store_once,
            checkpoint_path,
            every,
            self._output_mode,
        )

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._result.read()

    @abstractmethod
    def _open_result(self) -> Table | KeyedTable:
        """Return the result table, which `_store` writes last."""

    @abstractmethod
    def _changes(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Only filters and projections made here are pushed down to the source."""

    @abstractmethod
    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of `_changes` output to the view."""

    def _store_once(self, changes: DataFrame, batch: BatchId) -> None:
        if self._result.holds(batch):
            # Spark commits the state of a replayed batch only if the batch is evaluated.
            changes.write.format("noop").mode("append").save()
        else:
            self._store(changes, batch)


class KeyedView(MaterializedView):
    """A view that upserts the changed rows of each batch."""

    _columns: StructType
    _key: Sequence[str]
    _parts: str | None = None

    def _open_result(self) -> KeyedTable:
        return KeyedTable(
            self._warehouse, self.name, self._columns, self._key, self._parts
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        self._result.upsert(changes, batch)


class MinuteTotals(MaterializedView):
    """The warehouse's minute rollup, updated directly from the stream. Each batch only appends its partial aggregates.

    A rollup has a single source: either this view or inserts into the events table. The table is therefore not
    created until `follow` is called.
    """

    name = "minute_rollup"

    def follow(
        self, events: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        self._result.create(**{FED_BY_VIEW: True})
        if self._warehouse.inserts_feed_rollup():
            raise TableError(
                f"Inserts feed the rollup of {self._warehouse.path}, so a live view cannot feed it too."
            )
        return super().follow(events, every)

    def read(self) -> DataFrame:
        return merge_partial_aggregates(self._result.read())

    def _open_result(self) -> Table:
        return self._warehouse.minute_rollup

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.select("event_time", "event_type", "price")

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        append_batch({self._result: aggregate_by_minute(changes)}, batch)


class UserLatest(KeyedView):
    """Each user's latest page, latest device and event count."""

    name = "user_latest"
    _output_mode = "update"
    _columns = required_fields(
        user_id=LONG, last_page=TEXT, last_device=TEXT, last_seen=TIME, events=LONG
    )
    _key = ("user_id",)

    def _changes(self, events: DataFrame) -> DataFrame:
        return latest_user_activity(events)


class SlidingRevenue(KeyedView):
    """Purchases and revenue per country in one-hour windows that slide every 15 minutes."""

    name = "sliding_revenue"
    _output_mode = "update"
    _columns = required_fields(
        window_start=TIME, country=TEXT, purchases=LONG, revenue=MONEY
    )
    _key = ("window_start", "country")

    def _changes(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(is_purchase())
            .groupBy(F.window("event_time", "60 minutes", "15 minutes"), "country")
            .agg(F.count("*").alias("purchases"), money_sum("price").alias("revenue"))
            .withColumn("window_start", F.col("window.start"))
        )


class HourlyUniques(KeyedView):
    """Event counts and approximate distinct users and sessions per hour.

    The state for each hour is two HyperLogLog sketches of at most 64 KiB.
    """

    name = "hourly_uniques"
    _output_mode = "update"
    _columns = required_fields(
        hour_start=TIME, events=LONG, est_users=LONG, est_sessions=LONG
    )
    _key = ("hour_start",)

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.groupBy(
            F.date_trunc("hour", "event_time").alias("hour_start")
        ).agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(hll_sketch("user_id")).alias("est_users"),
            F.hll_sketch_estimate(hll_sketch("session_id")).alias("est_sessions"),
        )


class DeduplicatedEvents(MaterializedView):
    """An events table that stores each event once, no matter how late its duplicates arrive.

    The table itself serves as the deduplication state. Duplicates share an event time, so a batch is compared only
    with the day partitions that it touches.
    """

    name = "distinct_events"

    def read(self) -> DataFrame:
        return self._result.read().select(
            *EVENT_COLUMNS, month_key("event_time").alias(MONTH_COLUMN)
        )

    def _open_result(self) -> Table:
        return self._warehouse.table(
            self.name,
            replace(
                EVENTS_SPEC, month_from=None, parts=day_partition_expr("event_time")
            ),
        ).create()

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.select(*EVENT_COLUMNS)

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        with cached(changes.distinct()) as incoming_events:
            existing_events, incoming_ids = self._result.read_parts_of(
                incoming_events
            ), incoming_events.select("event_id")
            if is_broadcastable(incoming_ids):
                existing_events = existing_events.join(
                    F.broadcast(incoming_ids), "event_id", "left_semi"
                )
            append_batch(
                {
                    self._result: incoming_events.join(
                        existing_events, list(EVENT_COLUMNS), "left_anti"
                    )
                },
                batch,
            )


class TrafficAlerts(MaterializedView):
    """Completed hours whose traffic spikes or drops compared with the same hour of the previous week.

    A late event can trigger or retract alerts a week later. The state is only one count per hour, so each batch
    re-evaluates all hours. A total outage produces no batch; it shows up in the loader's health report instead.
    """

    name = "traffic_alerts"
    _output_mode = "complete"

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime] = now):
        super().__init__(warehouse)
        self._clock = clock

    def _open_result(self) -> Table:
        schema = required_fields(
            hour_start=TIME, events=LONG, baseline=DOUBLE, alert=TEXT
        )
        return self._warehouse.table(self.name, TableSpec(schema)).create()

    def _changes(self, events: DataFrame) -> DataFrame:
        return hourly_counts(events)

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        self._result.replace(traffic_alerts(changes, self._clock()), batch)
        self._result.sweep(READER_GRACE_PERIOD)
