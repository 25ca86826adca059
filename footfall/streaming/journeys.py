"""Materialized views in which a late event can change the results for events close to it in time.

State is kept in tables rather than per key in the state store because the data is skewed: one session can hold a
third of all events, and tables let every batch distribute it across the cluster. The tables are partitioned by day,
and a batch reads only the partitions that its events can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.measures import is_cart, is_purchase, is_view
from footfall.functions.times import HOUR_SECONDS
from footfall.operators.skew import broadcast_if_small
from footfall.reports.funnels import STAGES, checkout_waits, funnel_levels
from footfall.reports.visits import (
    VISIT_INACTIVITY_GAP,
    merge_partial_visits,
    build_partial_visits,
    with_merged_start,
)
from footfall.schema import (
    BOOLEAN,
    DATE,
    EVENT_SCHEMA,
    INTEGER,
    LONG,
    MONEY,
    TEXT,
    TIME,
    concat_schemas,
    nullable_fields,
    required_fields,
)
from footfall.scratch import cached, materialize
from footfall.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from footfall.sources.table import (
    READER_GRACE_PERIOD,
    BatchId,
    Table,
    TableSpec,
    day_partition_expr,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming.jobs import append_batch
from footfall.streaming.views import KeyedView, MaterializedView


class UserVisits(KeyedView):
    """Each user's visits, sessionized with a 30-minute inactivity gap. A late event can extend a visit or merge two.

    A visit is stored in every day partition it spans, so the partitions around an event contain every visit that
    the event can affect.
    """

    name = "user_visits"
    _columns = required_fields(
        day=DATE,
        user_id=LONG,
        visit_start=TIME,
        visit_end=TIME,
        events=LONG,
        revenue=MONEY,
    )
    _key = ("day", "user_id", "visit_start")
    _parts = day_partition_expr("day")

    def read(self) -> DataFrame:
        return (
            self._result.read()
            .filter(F.col("day") == F.to_date("visit_start"))
            .drop("day")
        )

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.select("user_id", "event_time", "event_type", "price")

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        with cached(build_partial_visits(changes)) as partial_visits:
            lookup_days = F.sequence(
                F.to_date(F.col("visit_start") - VISIT_INACTIVITY_GAP),
                F.to_date(F.col("visit_end") + VISIT_INACTIVITY_GAP),
            )
            existing_visits = self._result.look_up(
                partial_visits.select(F.explode(lookup_days).alias("day"), "user_id")
            )
            changed_visits = self._changed_visits(
                existing_visits.drop("day").distinct(), partial_visits
            )
            visit_days = F.explode(
                F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))
            )
            self._result.upsert(changed_visits.withColumn("day", visit_days), batch)

    @staticmethod
    def _changed_visits(
        existing_visits: DataFrame, partial_visits: DataFrame
    ) -> DataFrame:
        all_visits = existing_visits.withColumn("is_new", F.lit(False)).unionByName(
            partial_visits.withColumn("is_new", F.lit(True))
        )
        is_affected = F.bool_or("is_new").over(
            Window.partitionBy("user_id", "merged_start")
        )
        # Every row contributes to its merged visit. An existing visit that now starts earlier also emits a tombstone
        # for its old key.
        start_changed = F.col("visit_start") != F.col("merged_start")
        old_key = F.when(start_changed & ~F.col("is_new"), F.col("visit_start"))
        rekeyed_visits = (
            with_merged_start(all_visits)
            .withColumn("is_affected", is_affected)
            .filter("is_affected")
            .withColumn(
                "visit_start",
                F.explode(F.array_compact(F.array("merged_start", old_key))),
            )
        )
        return merge_partial_visits(
            rekeyed_visits.withColumn(TOMBSTONE_COLUMN, start_changed), TOMBSTONE_COLUMN
        )


class CheckoutWaits(KeyedView):
    """Each purchase joined to its session's latest add-to-cart in the preceding hour, regardless of arrival order."""

    name = "checkout_waits"
    _columns = required_fields(
        session_id=TEXT, event_id=TEXT, purchased_at=TIME, carted_at=TIME, wait_ms=LONG
    )
    _key = ("session_id", "event_id", "purchased_at")
    _parts = day_partition_expr("purchased_at")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._log = _SessionEventStore(warehouse, f"{self.name}_log", "event_id")

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.filter(is_cart() | is_purchase()).select(
            "session_id", "event_time", "event_type", "event_id"
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        self._log.append(changes, batch)
        self._result.upsert(
            checkout_waits(self._log.read(_adjacent_hour_buckets(changes))), batch
        )


class DailyFunnel(MaterializedView):
    """Session counts by start day and level reached in the one-hour funnel.

    New events can only raise a session's level or make its start earlier. A batch therefore searches for funnel
    sequences only around its own events, and only in sessions that have a view and an add-to-cart but have not
    completed the funnel. It keeps each session's highest level and earliest start, then adjusts the counts for the
    sessions that changed.
    """

    name = "daily_funnel"

    _SESSION_PARTS = 16
    _SESSION = concat_schemas(
        required_fields(
            session_id=TEXT, start_day=DATE, level=INTEGER, has_cart=BOOLEAN
        ),
        nullable_fields(former_day=DATE, former_level=INTEGER),
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._log = _SessionEventStore(warehouse, f"{self.name}_log")
        # A session may have started on any day, so hash-partition by session ID instead.
        partition_expr = f"pmod(xxhash64(session_id), {self._SESSION_PARTS})"
        self._sessions = KeyedTable(
            warehouse,
            f"{self.name}_sessions",
            self._SESSION,
            ["session_id"],
            partition_expr,
        )

    def _open_result(self) -> Table:
        schema = required_fields(start_day=DATE, level=INTEGER, sessions=LONG)
        return self._warehouse.table(self.name, TableSpec(schema)).create()

    def _changes(self, events: DataFrame) -> DataFrame:
        return events.select(
            "session_id",
            F.date_trunc("second", "event_time").alias("event_time"),
            "event_type",
        )

    def _store(self, changes: DataFrame, batch: BatchId) -> None:
        funnel_events = changes.filter(is_view() | is_cart() | is_purchase())
        self._log.append(funnel_events, batch)
        self._sessions.upsert(
            self._with_chains(self._touched_sessions(changes), funnel_events), batch
        )
        self._result.replace(self._recounted(self._sessions.last_upsert()), batch)
        self._result.sweep(READER_GRACE_PERIOD)

    def _touched_sessions(self, events: DataFrame) -> DataFrame:
        """Return the batch's sessions, updating only the state that does not depend on event order."""
        session_aggregates = events.groupBy("session_id").agg(
            F.to_date(F.min("event_time")).alias("day"),
            F.bool_or(is_view()).alias("views"),
            F.bool_or(is_cart()).alias("carts"),
        )
        with cached(session_aggregates):
            sessions = session_aggregates.join(
                self._sessions.look_up(session_aggregates.select("session_id")),
                "session_id",
                "left",
            ).select(
                "session_id",
                F.least("day", "start_day").alias("start_day"),
                F.greatest(F.col("views").cast("int"), "level").alias("level"),
                F.greatest("carts", "has_cart").alias("has_cart"),
                F.col("start_day").alias("former_day"),
                F.col("level").alias("former_level"),
            )
            return materialize(sessions)

    def _with_chains(self, sessions: DataFrame, funnel_events: DataFrame) -> DataFrame:
        candidate_sessions = sessions.filter(
            F.col("has_cart") & F.col("level").between(1, len(STAGES) - 1)
        )
        nearby_events = self._log.read(
            _adjacent_hour_buckets(funnel_events).join(
                candidate_sessions, "session_id", "left_semi"
            )
        )
        reached_levels = funnel_levels(nearby_events, {"reached": HOUR_SECONDS})
        return sessions.join(reached_levels, "session_id", "left").withColumn(
            "level", F.greatest("level", "reached")
        )

    def _recounted(self, sessions: DataFrame) -> DataFrame:
        increments = sessions.select("start_day", "level", F.lit(1))
        decrements = sessions.filter(F.isnotnull("former_day")).select(
            "former_day", "former_level", F.lit(-1)
        )
        counts = self._result.read().union(increments).union(decrements)
        return (
            counts.groupBy("start_day", "level")
            .agg(F.sum("sessions").alias("sessions"))
            .filter("sessions != 0")
        )


class _SessionEventStore:
    """Stores the events a view has processed, so that a late event can be evaluated with those close to it in time."""

    def __init__(self, warehouse: Warehouse, name: str, *extra_columns: str):
        schema = concat_schemas(
            [
                EVENT_SCHEMA[column]
                for column in ("session_id", "event_time", "event_type", *extra_columns)
            ]
        )
        self._table = warehouse.table(
            name, TableSpec(schema, parts=day_partition_expr("event_time"))
        ).create()

    def append(self, events: DataFrame, batch: BatchId) -> None:
        append_batch({self._table: events.distinct()}, batch)

    def read(self, hour_buckets: DataFrame) -> DataFrame:
        """Return the events in the given (session, hour) buckets.

        Including the hour in the join key also spreads a skewed session across tasks.
        """
        with cached(hour_buckets):
            events = self._table.read_parts_of(
                hour_buckets.withColumnRenamed("hour", "event_time")
            )
            events = events.withColumn("hour", F.date_trunc("hour", "event_time"))
            return materialize(
                events.join(
                    broadcast_if_small(hour_buckets), hour_buckets.columns, "left_semi"
                ).drop("hour")
            )


def _adjacent_hour_buckets(events: DataFrame) -> DataFrame:
    """Return the distinct (`session_id`, `hour`) buckets covering one hour before and after each event."""
    hour = F.date_trunc("hour", "event_time")
    one_hour = timedelta(hours=1)
    return events.select(
        "session_id",
        F.explode(F.array(hour - one_hour, hour, hour + one_hour)).alias("hour"),
    ).distinct()
