"""Message encoding and decoding. Each event is one JSON object, keyed by session id.

A payload is valid if it is exactly one JSON object with an accepted value for every declared field. Fields with a
default may be missing or null. Keys are matched by exact name, a duplicate key takes its last value, and undeclared
keys are ignored. `EVENT_FIELDS` declares the web event fields; a loader can be given any other list. Supported types:

* `string`: any JSON string, kept unchanged; `uuid`: a string of 8-4-4-4-12 hex digits, stored in lower case;
* `timestamp`: a valid UTC timestamp formatted as `yyyy-MM-dd HH:mm:ss.SSS`;
* `integer`: an unquoted 64-bit integer; `unsigned`: an integer from 0 to 2^63-1;
* `decimal(p,s)`: a number that fits after rounding half away from zero; `double`: any number;
* `boolean`: unquoted true or false.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from footfall import schema
from footfall.errors import SettingsError
from footfall.functions.binding import let
from footfall.functions.json import get_json_values, parse_json_object, json_type
from footfall.schema import EVENT_COLUMNS

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_UUID_PATTERN = (
    r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
)
_WIRE_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_INTEGER_PATTERN = r"0|[1-9]\d{0,18}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,9})(?:\.\d{1,20})?"

# Column names used by the message schema or added during ingestion.
_RESERVED_NAMES = {
    *schema.MESSAGE_SCHEMA.names,
    "reason",
    "inserted_at",
    "event_month",
    "load",
}


class _FieldType(NamedTuple):
    stored_as: DataType
    json_types: str
    """Regex matching the names of the accepted JSON types."""
    plain: str
    """Regex matching the value in its usual form, without exponents or escapes."""
    has_fixed_form: bool = False


_FIELD_TYPES = {
    "string": _FieldType(schema.TEXT, "string", r'[^"\\\x00-\x1f]*+'),
    "uuid": _FieldType(schema.TEXT, "string", _UUID_PATTERN, has_fixed_form=True),
    "timestamp": _FieldType(
        schema.TIME, "string", _WIRE_TIME_PATTERN, has_fixed_form=True
    ),
    "integer": _FieldType(schema.LONG, "integer", _INTEGER_PATTERN),
    "unsigned": _FieldType(schema.LONG, "integer", _INTEGER_PATTERN),
    "double": _FieldType(schema.DOUBLE, "integer|fraction", _NUMBER_PATTERN),
    "boolean": _FieldType(schema.BOOLEAN, "boolean", "true|false"),
}


class Field(NamedTuple):
    """A JSON key in the payload and the column it maps to."""

    name: str
    type: str
    default: str | float | bool | None = None

    @property
    def kind(self) -> _FieldType:
        if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", self.type):
            return _FIELD_TYPES["double"]._replace(
                stored_as=DecimalType(*map(int, decimal_match.groups()))
            )
        if self.type not in _FIELD_TYPES:
            raise SettingsError(
                f"The type of {self.name} must be decimal(p,s) or one of {', '.join(_FIELD_TYPES)}."
            )
        return _FIELD_TYPES[self.type]

    @property
    def default_sql(self) -> str | None:
        if self.default is None:
            return None
        literal = (
            "'" + str(self.default).replace("\\", "\\\\").replace("'", r"\'") + "'"
        )
        return (
            literal
            if self.type == "string"
            else f"CAST({literal} AS {self.kind.stored_as.simpleString()})"
        )


EVENT_FIELDS = (
    Field("event_id", "uuid"),
    Field("event_time", "timestamp"),
    Field("event_type", "string"),
    Field("user_id", "unsigned"),
    Field("session_id", "uuid"),
    Field("url", "string"),
    Field("referrer", "string", default=""),
    Field("device", "string"),
    Field("browser", "string"),
    Field("country", "string"),
    Field("price", "decimal(10,2)", default=0),
)


def parse_fields(fields_json: str) -> tuple[Field, ...]:
    """Parse field definitions from a JSON list such as `[["user_id", "unsigned"], ["consent", "boolean", false]]`."""
    try:
        fields = tuple(Field(*entry) for entry in json.loads(fields_json))
        valid_names = {
            field.name.lower()
            for field in fields
            if field.kind and re.fullmatch(r"[\w -]+", field.name)
        }
    except (TypeError, ValueError) as error:
        raise SettingsError(
            "Columns are a JSON list of [name, type] or [name, type, default]."
        ) from error
    if not fields or len(valid_names - _RESERVED_NAMES) < len(fields):
        reserved = ", ".join(sorted(_RESERVED_NAMES))
        raise SettingsError(
            f"Columns need distinct names of letters, digits, spaces, _ and -, other than {reserved}."
        )
    return fields


def decode_messages(
    messages: DataFrame, fields: Sequence[Field] = EVENT_FIELDS
) -> DataFrame:
    """Add a column per field and a `reason` that is null for valid messages. Invalid payloads never fail the job."""
    input_columns = messages.columns
    quoted_names = [f"`{field.name}`" for field in fields]
    texts_or_reason = F.coalesce(
        _extract_fields_with_regex("payload", fields),
        _extract_fields_with_variant("payload", fields),
    )
    # Use a generator to avoid re-evaluation: Catalyst copies projected expressions into every downstream filter on them.
    extracted_df = messages.select(*input_columns, F.inline(F.array(texts_or_reason)))
    casts_sql = ", ".join(
        _build_cast_sql(index, field) for index, field in enumerate(fields)
    )
    typed_df = extracted_df.selectExpr(
        *input_columns, "reason", f"inline(array(struct({casts_sql})))"
    )
    invalid_conditions = [f"{name} IS NULL" for name in quoted_names]
    invalid_conditions += [
        f"{name} < 0"
        for name, field in zip(quoted_names, fields)
        if field.type == "unsigned"
    ]
    reason_sql = f"coalesce(reason, if({' OR '.join(invalid_conditions)}, '{BAD_VALUE}', NULL)) AS reason"
    return typed_df.selectExpr(*input_columns, *quoted_names, reason_sql)


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages from `decode_messages` output, without their raw keys and payloads."""
    return decoded.filter(F.isnull("reason")).drop("reason", "msg_key", "payload")


def filter_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return the partition, offset, reason and payload of each invalid message in `decode_messages` output."""
    return decoded.filter(F.isnotnull("reason")).select(
        "partition_no", "log_offset", "reason", "payload"
    )


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Decode messages into events, dropping invalid messages."""
    return filter_valid_messages(decode_messages(messages)).select(*EVENT_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event as a `msg_key` and a single-line JSON `payload`, truncating the time to milliseconds."""
    formatted_df = events.withColumn(
        "event_time", F.date_format("event_time", WIRE_TIME_FORMAT)
    )
    return formatted_df.select(
        F.col("session_id").alias("msg_key"),
        F.to_json(F.struct(*EVENT_COLUMNS)).alias("payload"),
    )


def _extract_fields_with_variant(payload: str, fields: Sequence[Field]) -> Column:
    """Return a struct with either `texts`, the field values as strings, or the `reason` the payload is invalid.

    VARIANT preserves JSON types, whereas `from_json` would accept `42` as a string and `"42"` as a price.
    """
    required_fields_pattern = ",".join(
        r"(?!null)\w+" if field.default is None else r"\w+" for field in fields
    )
    allowed_types_pattern = ",".join(
        f"({field.kind.json_types}|null)" for field in fields
    )

    def extract_texts_and_types(values: Column) -> Column:
        types = F.array_join(
            F.transform(values, lambda value: json_type(value, split_numbers=True)), ","
        )
        return F.struct(
            values.cast("array<string>").alias("texts"), types.alias("types")
        )

    def validate(extracted: Column) -> Column:
        texts = extracted["texts"]
        types = extracted["types"]
        has_bad_value = ~types.rlike(rf"\A{allowed_types_pattern}\z")
        for index, field in enumerate(fields):
            if field.kind.has_fixed_form:
                has_bad_value |= ~texts[index].rlike(rf"\A{field.kind.plain}\z")
        reason = (
            F.when(texts.isNull(), MALFORMED)
            .when(~types.rlike(rf"\A{required_fields_pattern}\z"), MISSING_FIELD)
            .when(has_bad_value, BAD_VALUE)
        )
        return let(
            reason,
            lambda error: F.struct(
                F.when(error.isNull(), texts).alias("texts"), error.alias("reason")
            ),
        )

    return let(
        let(
            get_json_values(
                parse_json_object(payload), [field.name for field in fields]
            ),
            extract_texts_and_types,
        ),
        validate,
    )


def _extract_fields_with_regex(payload: str, fields: Sequence[Field]) -> Column:
    """Fast path for `_extract_fields_with_variant` that returns the same struct, or null if the regex does not match.

    Matches payloads with exactly the declared keys, in order, and no exponents or escapes. Nearly all payloads
    qualify, and one regex match is much cheaper than parsing the JSON.
    """

    def build_field_pattern(field: Field) -> str:
        quote = '"' if field.kind.json_types == "string" else ""
        return f'"{field.name}": ?{quote}({field.kind.plain}){quote}'

    payload_pattern = (
        r"(?s)\A(?:\{" + ", ?".join(map(build_field_pattern, fields)) + r"(\})|.*)\z"
    )
    # Captured values never contain a quote, so it is a safe delimiter. For other payloads the closing-brace group is empty.
    delimited_values = F.regexp_replace(
        payload,
        payload_pattern,
        '"'.join(f"${group + 1}" for group in range(len(fields) + 1)),
    )
    null_reason = F.lit(None).cast("string").alias("reason")

    def build_struct_if_matched(texts: Column) -> Column:
        return F.when(
            texts[len(fields)] != "", F.struct(texts.alias("texts"), null_reason)
        )

    return let(F.split(delimited_values, '"'), build_struct_if_matched)


def _build_cast_sql(index: int, field: Field) -> str:
    """Build the SQL expression that casts `texts[index]` to the field's type, yielding null if it is out of range."""
    value_sql = f"texts[{index}]"
    if field.default is not None:
        value_sql = f"coalesce({value_sql}, string({field.default_sql}))"
    if field.type == "uuid":
        value_sql = f"lower({value_sql})"
    return f"try_cast({value_sql} AS {field.kind.stored_as.simpleString()}) AS `{field.name}`"
