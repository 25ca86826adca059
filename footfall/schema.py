"""Explicit schema definitions. The library never relies on schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(18, 2)

PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
KNOWN_EVENT_TYPES = (PAGE_VIEW, CLICK, ADD_TO_CART, PURCHASE)

DIRECT_REFERRER = ""


def required_fields(**columns: DataType) -> StructType:
    """Build a schema of non-nullable columns."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in columns.items()
        ]
    )


def nullable_fields(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: Iterable[StructField]) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


EVENT_SCHEMA = required_fields(
    event_id=TEXT,
    event_time=TIME,
    event_type=TEXT,
    user_id=LONG,
    session_id=TEXT,
    url=TEXT,
    referrer=TEXT,
    device=TEXT,
    browser=TEXT,
    country=TEXT,
    price=PRICE,
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

INSERTED_EVENT_SCHEMA = concat_schemas(EVENT_SCHEMA, required_fields(inserted_at=TIME))

MESSAGE_SCHEMA = concat_schemas(
    required_fields(partition_no=LONG, log_offset=LONG, appended_at=TIME),
    nullable_fields(msg_key=TEXT, payload=TEXT),
)

CONSUMER_COMMIT_SCHEMA = concat_schemas(
    required_fields(
        consumer_group=TEXT, partition_no=LONG, next_offset=LONG, committed_at=TIME
    ),
    nullable_fields(member_name=TEXT),
)

MESSAGE_CORRECTION_SCHEMA = concat_schemas(
    required_fields(
        correction_id=LONG, partition_no=LONG, log_offset=LONG, corrected_at=TIME
    ),
    nullable_fields(payload=TEXT),
)

MINUTE_TOTAL_SCHEMA = required_fields(
    minute=TIME, event_type=TEXT, events=LONG, revenue=MONEY
)

EXPORTED_MINUTE_TOTAL_SCHEMA = required_fields(
    minute_start=TIME, event_type=TEXT, event_count=LONG, revenue=MONEY
)

QUERY_LOG_SCHEMA = concat_schemas(
    required_fields(query_id=TEXT, started_at=TIME),
    nullable_fields(
        kind=TEXT, duration_ms=LONG, rows_read=LONG, bytes_read=LONG, main_table=TEXT
    ),
)
