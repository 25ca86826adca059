"""Helpers for building small test inputs and comparing results."""

import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall import schema
from footfall.sources.table import Table

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)

EXPORT_SCHEMAS = {
    "web_events": schema.INSERTED_EVENT_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "consumer_commits": schema.CONSUMER_COMMIT_SCHEMA,
    "minute_partials": schema.EXPORTED_MINUTE_TOTAL_SCHEMA,
    "query_log": schema.QUERY_LOG_SCHEMA,
    "message_corrections": schema.MESSAGE_CORRECTION_SCHEMA,
}

_id_counter = itertools.count(1)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def uuid_from_int(number: int) -> str:
    return str(uuid.UUID(int=number))


def make_event(
    kind: str = "page_view",
    when: float | str | datetime = 0,
    *,
    session: int = 1,
    price="0",
    **columns,
) -> dict:
    """Build an event with a unique ID. `when` is a timestamp or an offset in seconds from `NOON`."""
    if not isinstance(when, datetime):
        when = at(when) if isinstance(when, str) else NOON + timedelta(seconds=when)
    return {
        "event_id": uuid_from_int(next(_id_counter)),
        "event_time": when,
        "event_type": kind,
        "user_id": 1,
        "session_id": uuid_from_int(session),
        "url": "/",
        "referrer": "",
        "device": "desktop",
        "browser": "any",
        "country": "DE",
        "price": Decimal(price),
        "inserted_at": when,
        **columns,
    }


def payload_of(row: dict) -> str:
    fields = {name: row[name] for name in schema.EVENT_COLUMNS}
    return json.dumps(
        {
            **fields,
            "event_time": f"{row['event_time']:%F %T.%f}"[:-3],
            "price": float(row["price"]),
        }
    )


def message(
    content: dict | str | None,
    partition: int = 0,
    offset: int | None = None,
    appended_at=NOON,
) -> dict:
    """Build a topic message from an event or a raw payload. The offset auto-increments by default."""
    return {
        "partition_no": partition,
        "log_offset": next(_id_counter) if offset is None else offset,
        "appended_at": appended_at,
        "msg_key": None,
        "payload": payload_of(content) if isinstance(content, dict) else content,
    }


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    columns: StructType = schema.INSERTED_EVENT_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(columns))
    )


def write_stream_file(folder: Path, rows: Iterable[dict], columns: StructType) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    parquet.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(columns)), folder / "_arriving"
    )
    (folder / "_arriving").rename(folder / f"{next(_id_counter):09d}.parquet")


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every export table as Parquet, leaving unspecified tables empty."""
    for name, table_schema in EXPORT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        parquet.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in EXPORT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by all non-floating-point values."""
    rows = [tuple(record.values()) for record in collect_rows(result)]
    return sorted(
        rows,
        key=lambda row: [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    approx_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in rows_of(expected)
    ]
    assert rows_of(actual) == approx_rows


def sorted_event_ids(events: DataFrame | Iterable[dict]) -> list[str]:
    return sorted(
        row["event_id"]
        for row in (collect_rows(events) if isinstance(events, DataFrame) else events)
    )


def list_data_files(table: Table, month: int | str = "*") -> set[Path]:
    """Return the table's data files on storage, including unpublished ones."""
    return set(Path(table.path).glob(f"*/event_month={month}/*.parquet"))


@contextmanager
def crash_when_publishing(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or just after) the named table is published, and assert that the block raises it."""
    original_publish = Table.publish

    def failing_publish(table: Table, *args, **kwargs) -> None:
        is_target = Path(table.path).name == table_name
        if after or not is_target:
            original_publish(table, *args, **kwargs)
        if is_target:
            raise RuntimeError("staged crash")

    with mock.patch.object(Table, "publish", failing_publish), pytest.raises(
        Exception, match="staged crash"
    ):
        yield
