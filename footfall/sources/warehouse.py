"""The warehouse tables for one shop, stored under a single root folder."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.errors import TableError
from footfall.functions.times import timestamp_literal, to_month_key
from footfall.schema import LONG, TEXT, TIME
from footfall.sources.files import Directory
from footfall.sources.messages import EVENT_FIELDS, Field
from footfall.sources.status import (
    MAX_SILENCE,
    JobStatus,
    is_alive,
    read_status,
    signs_of_life,
)
from footfall.sources.table import MONTH_COLUMN, Table, TableSpec

LOADER = "loader"

# Manifest metadata key that marks a rollup as a live view, which consumes the topic directly.
FED_BY_VIEW = "fed_by_view"

_PLACEHOLDER_SPEC = TableSpec(schema.required_fields())


def build_events_spec(fields: Sequence[Field]) -> TableSpec:
    """Build an events table spec, partitioned by the month of the first timestamp field, with an insert timestamp.

    Rows are sorted by the reports' filter columns, from low to high cardinality, so that Parquet statistics
    enable data skipping.
    """
    events_schema = schema.required_fields(
        **{field.name: field.kind.stored_as for field in fields}
    )
    time_column = next(
        (field.name for field in fields if field.type == "timestamp"), None
    )
    return TableSpec(
        events_schema,
        month_from=time_column,
        sort_by=tuple(
            name
            for name in ("event_type", "country", time_column)
            if name in events_schema.names
        ),
        defaults={
            field.name: field.default_sql
            for field in fields
            if field.default is not None
        },
        stamp="inserted_at",
        notes={"fields": fields},
    )


EVENTS_SPEC = build_events_spec(EVENT_FIELDS)

# Partial aggregates: a key can have multiple rows, which readers must sum.
MINUTE_ROLLUP_SPEC = TableSpec(
    schema.MINUTE_TOTAL_SCHEMA, month_from="minute", sort_by=("minute", "event_type")
)

QUARANTINE_SPEC = TableSpec(
    schema.concat_schemas(
        schema.required_fields(partition_no=LONG, log_offset=LONG, reason=TEXT),
        schema.nullable_fields(payload=TEXT),
    )
)

# Load metrics and offsets per loader batch and topic partition.
LOAD_LEDGER_SPEC = TableSpec(
    schema.concat_schemas(
        schema.required_fields(
            partition_no=LONG,
            messages=LONG,
            stored=LONG,
            rejected=LONG,
            next_offset=LONG,
        ),
        schema.nullable_fields(
            earliest_event=TIME,
            latest_event=TIME,
            consumer_group=TEXT,
            member_name=TEXT,
        ),
    ),
    defaults={
        **dict.fromkeys(("messages", "stored", "rejected"), "0"),
        **dict.fromkeys(("earliest_event", "latest_event", "member_name"), "NULL"),
    },
    stamp="committed_at",
)


class Warehouse:
    """The tables under `path`. Accessing a table does not create it.

    `fields` overrides the default web event schema for a new events table and is persisted in its metadata.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[Field] | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._wanted_fields = fields and tuple(fields)

    @cached_property
    def event_fields(self) -> tuple[Field, ...]:
        table = self.table("web_events", _PLACEHOLDER_SPEC)
        if not table.exists():
            return self._wanted_fields or EVENT_FIELDS
        fields = tuple(
            map(Field._make, table.manifest().notes.get("fields", EVENT_FIELDS))
        )
        if self._wanted_fields not in (None, fields):
            raise TableError(
                f"The table at {table.path} was created with other columns."
            )
        return fields

    @cached_property
    def events(self) -> Table:
        return self.table("web_events", build_events_spec(self.event_fields))

    @cached_property
    def minute_rollup(self) -> Table:
        return self.table("minute_rollup", MINUTE_ROLLUP_SPEC)

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINE_SPEC)

    @cached_property
    def load_ledger(self) -> Table:
        return self.table("load_ledger", LOAD_LEDGER_SPEC)

    @cached_property
    def releases(self) -> Table:
        """The messages released from quarantine, each with the correction applied and the resulting event."""
        release_schema = schema.required_fields(
            replay_no=LONG, partition_no=LONG, log_offset=LONG, correction_id=LONG
        )
        return self.table(
            "quarantine_releases",
            TableSpec(schema.concat_schemas(release_schema, self.events.spec.columns)),
        )

    def commits(self) -> DataFrame:
        """Return the loaders' offsets as `schema.CONSUMER_COMMIT_SCHEMA`. Each is past the highest offset read."""
        ledger_df = self.load_ledger.read(stamped=True).filter(
            F.isnotnull("consumer_group")
        )
        max_exprs = [
            F.max(name).alias(name) for name in ("next_offset", "committed_at")
        ]
        offsets_df = ledger_df.groupBy(
            "consumer_group", "partition_no", "member_name"
        ).agg(*max_exprs)
        return offsets_df.select(schema.CONSUMER_COMMIT_SCHEMA.names)

    def inserts_feed_rollup(self) -> bool:
        """Return whether there is a rollup that inserts should update. One fed by a live view would double count."""
        return (
            self.minute_rollup.exists()
            and FED_BY_VIEW not in self.minute_rollup.manifest().notes
        )

    def table(self, name: str, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.path}/{name}", spec)

    def save(
        self, name: str, df: DataFrame, spec: TableSpec | None = None
    ) -> DataFrame:
        """Create or overwrite table `name` with `df` and read it back."""
        table = self.table(name, spec or TableSpec(df.schema)).create()
        table.replace(df)
        return table.read().select(df.columns)

    def unreferenced_paths(self) -> list[str]:
        """Return the folders that no table references, either retired or not yet published."""
        tables = (
            self.table(name, _PLACEHOLDER_SPEC)
            for name in Directory(self.spark, self.path).names()
        )
        return [path for table in tables for path in table.unreferenced_paths()]

    def checkpoint_path(self, job: str) -> str:
        """Return a streaming job's checkpoint location."""
        return f"{self.path}/checkpoints/{job}"

    def status_path(self, job: str = "") -> str:
        """Return the location of a job's status reports."""
        return f"{self.path}/status/{job}"

    def job_status(
        self, job: str = LOADER, heartbeat_timeout: timedelta = MAX_SILENCE
    ) -> JobStatus:
        return read_status(self.spark, self.status_path(job), heartbeat_timeout)

    def require_idle(self, exclude_job: str | None = None) -> None:
        """Raise if any loader or command other than `exclude_job` is running on these tables."""
        for job in Directory(self.spark, self.status_path()).names():
            if job != exclude_job and is_alive(self.spark, self.status_path(job)):
                raise TableError(
                    f"The job {job} is writing to {self.path}. Stop it first."
                )

    def require_safe_to_write(self, exclude_job: str | None = None) -> None:
        """Call `require_idle`, except on HDFS: only there can a rename not overwrite another writer's manifest."""
        if not Directory(self.spark, self.path).uri.startswith("hdfs:"):
            self.require_idle(exclude_job)

    @contextmanager
    def claimed(self, needs_idle: bool = False) -> Iterator[Self]:
        """Register as a running job while the context is active, raising if it is not safe to write.

        Registration precedes the check for other jobs, so at most one of two conflicting jobs that start
        concurrently proceeds.
        """
        status_dir = Directory(self.spark, self.status_path()).new_folder("command-")
        check_conflicts = (
            self.require_idle if needs_idle else self.require_safe_to_write
        )
        try:
            with signs_of_life(self.spark, status_dir.path):
                check_conflicts(exclude_job=status_dir.name)
                yield self
        finally:
            status_dir.remove()


def filter_events_since(events_df: DataFrame, start: datetime) -> DataFrame:
    """Return events at or after `start`. Also filters by month, as Spark cannot prune partitions from the time."""
    if MONTH_COLUMN in events_df.columns:
        events_df = events_df.filter(F.col(MONTH_COLUMN) >= to_month_key(start))
    return events_df.filter(F.col("event_time") >= timestamp_literal(start))


def filter_events_before(events_df: DataFrame, end: datetime) -> DataFrame:
    """Return events before `end`, pruning month partitions like `filter_events_since`."""
    if MONTH_COLUMN in events_df.columns:
        events_df = events_df.filter(F.col(MONTH_COLUMN) <= to_month_key(end))
    return events_df.filter(F.col("event_time") < timestamp_literal(end))
