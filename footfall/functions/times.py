"""Date and time expressions. The session time zone must be UTC; see `footfall.configure`."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE_SECONDS = 60
HOUR_SECONDS = 60 * MINUTE_SECONDS
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS


def now() -> datetime:
    return utc_now().replace(microsecond=0)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is interpreted as UTC, never as local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(to_utc(dt))


def get_min_timestamp(df: DataFrame, time_col: str) -> Column:
    """Return the earliest timestamp, or null if there is none, as a literal so later scans can skip older files."""
    (micros,) = df.agg(F.unix_micros(F.min(time_col))).first()
    return F.timestamp_micros(F.lit(micros).cast("long"))


def start_of_day(dt: datetime) -> datetime:
    return to_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def to_month_key(dt: datetime) -> int:
    """Return the `month_key` of a Python datetime."""
    return to_utc(dt).year * 100 + to_utc(dt).month


def month_key(time_col: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202405."""
    return F.year(time_col) * 100 + F.month(time_col)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of second boundaries crossed, so 0.900 s to 1.100 s gives 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def period_index(time_col: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time_col) / period_seconds)
