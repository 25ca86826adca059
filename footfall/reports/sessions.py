"""Session-level reports. A session is all events with the same `session_id`, regardless of duration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import (
    is_purchase,
    is_view,
    purchase_revenue,
    view_and_purchase_counts,
)
from footfall.functions.times import seconds_between
from footfall.operators.sequences import sequence_count
from footfall.operators.timeline import Timeline, lag, row_number
from footfall.scratch import materialize

STEP_SORT_COLUMNS = ("event_time", "event_id", "event_type")

# Timestamps and IDs are not unique, so the remaining columns break ties for a session's first and last event.
_EVENT_SORT_COLUMNS = (
    *STEP_SORT_COLUMNS,
    "user_id",
    "url",
    "referrer",
    "device",
    "browser",
    "country",
)


def first_event(through: str = "country") -> Column:
    """Return an aggregate of the group's first event, as a struct of the sort columns up to and including `through`."""
    return F.min(_event_sort_key(through))


def last_event(through: str = "country") -> Column:
    """Return an aggregate of the group's last event, with the same struct fields as `first_event`."""
    return F.max(_event_sort_key(through))


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its first event's user and source, entry and exit pages, duration and revenue."""
    sessions = events.groupBy("session_id").agg(
        first_event().alias("first"),
        last_event(through="url").alias("last"),
        F.count("*").alias("events"),
        *view_and_purchase_counts(),
        purchase_revenue().alias("revenue"),
    )
    return sessions.select(
        "session_id",
        "first.user_id",
        "first.device",
        "first.referrer",
        "first.country",
        F.col("first.url").alias("entry_page"),
        F.col("last.url").alias("exit_page"),
        F.col("first.event_time").alias("started_at"),
        F.col("last.event_time").alias("ended_at"),
        seconds_between("first.event_time", "last.event_time").alias(
            "duration_seconds"
        ),
        "events",
        "page_views",
        "purchases",
        "revenue",
    )


def session_steps(events: DataFrame) -> DataFrame:
    """Return each event with its step number within the session and the seconds since the previous event."""
    steps = _add_step_numbers(events, ["session_id"], STEP_SORT_COLUMNS)
    return steps.select(
        "session_id", "step", "event_id", "event_time", "event_type", "secs_since_prev"
    )


def busiest_sessions(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` sessions with the most events, which helps identify bots and stuck clients."""
    event_counts = events.groupBy("session_id").agg(F.count("*").alias("events"))
    return event_counts.orderBy(F.desc("events"), "session_id").limit(count)


def busiest_session_timeline(events: DataFrame) -> DataFrame:
    """Return the largest session's events in order, with step numbers and the seconds since the previous event."""
    top_ids = [row.session_id for row in busiest_sessions(events, count=1).collect()]
    order_by = (*STEP_SORT_COLUMNS, "url")
    # The table layout does not support pruning by session, so materialize the rows to avoid repeated scans.
    steps = _add_step_numbers(
        materialize(events.filter(F.col("session_id").isin(top_ids)).select(*order_by)),
        [],
        order_by,
    )
    return steps.select(
        "event_time", "event_type", "url", "step", "secs_since_prev"
    ).orderBy("step")


def view_purchase_sequences(events: DataFrame) -> DataFrame:
    """Count how often a view is later followed by a purchase, treating the whole table as one sequence."""
    return sequence_count(events, [], STEP_SORT_COLUMNS, is_view(), is_purchase()).toDF(
        "view_then_purchase_sequences"
    )


def session_sequences(events: DataFrame) -> DataFrame:
    """Count how often a view is later followed by a purchase within each session."""
    return sequence_count(
        events, ["session_id"], STEP_SORT_COLUMNS, is_view(), is_purchase()
    )


def _event_sort_key(through: str) -> Column:
    return F.struct(*_EVENT_SORT_COLUMNS[: _EVENT_SORT_COLUMNS.index(through) + 1])


def _add_step_numbers(
    events: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    timeline = Timeline.of(
        events.select(*partition_by, *order_by), partition_by, order_by
    )
    steps = timeline.add(step=row_number(), previous_time=lag("event_time")).rows
    return steps.withColumn(
        "secs_since_prev", seconds_between("previous_time", "event_time")
    )
