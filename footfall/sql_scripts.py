"""Run ad hoc Spark SQL scripts against the stored data."""

import re
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from footfall import schema
from footfall.functions.times import to_utc
from footfall.reports import audience, funnels, sessions, visits
from footfall.sources.dataset import (
    COMMITS,
    EVENTS,
    MESSAGES,
    MINUTE_PARTIALS,
    QUERY_LOG,
    Dataset,
)

# Reports that plain SQL either cannot express or would skew by sending all rows of a hot session to one task.
REPORT_VIEWS = {
    "session_funnel_levels": funnels.session_funnel_levels,
    "session_sequences": sessions.session_sequences,
    "session_steps": sessions.session_steps,
    "session_summary": sessions.session_summary,
    "user_active_days": audience.user_active_days,
    "user_visits": visits.user_visits,
}

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
_STATEMENT_RE = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping empty and comment-only statements."""
    statements = _STATEMENT_RE.findall(script)
    return [
        stmt.strip()
        for stmt in statements
        if re.sub(_COMMENT_PATTERN, "", stmt, flags=re.DOTALL).strip()
    ]


def register_views(dataset: Dataset) -> None:
    """Register each table in the dataset as a temporary view of the same name."""
    readers = {
        EVENTS: dataset.events,
        MINUTE_PARTIALS: lambda: dataset.minute_partials().toDF(
            *schema.EXPORTED_MINUTE_TOTAL_SCHEMA.names
        ),
        QUERY_LOG: dataset.query_log,
        MESSAGES: dataset.messages,
        COMMITS: dataset.commits,
    }
    for name, read_table in readers.items():
        if dataset.has(name):
            read_table().createOrReplaceTempView(name)


def run_script(dataset: Dataset, script: str, as_of: datetime) -> Iterator[DataFrame]:
    """Run the statements in order and yield each result. Statements can reference `REPORT_VIEWS` and `:as_of`."""
    register_views(dataset)
    for name, build_report in REPORT_VIEWS.items():
        # Building a report eagerly samples the events, so only register the views that the script mentions.
        if name in script.lower():
            build_report(dataset.events()).createOrReplaceTempView(name)
    for statement in split_statements(script):
        # Spark rejects parameters, even unused ones, in some statements such as view definitions.
        yield dataset.spark.sql(
            statement, {"as_of": to_utc(as_of)} if ":as_of" in statement else None
        )
