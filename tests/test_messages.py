"""Tests of the message format against a strict pure-Python reference decoder. The invalid payloads are synthetic."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from footfall import schema
from footfall.reports.delivery import message_field_profile
from footfall.sources.messages import (
    decode_messages,
    encode_events,
    decode_valid_events,
)
from tests.awkward import make_edge_case_events
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    message,
    payload_of,
    collect_rows,
    rows_of,
)

VALID_PAYLOAD = payload_of(
    make_event("purchase", "2024-02-29 10:00:00.900", price="19.99", user_id=42)
)

UUID_JSON_VALUES = [
    '"ABCDEF00-0000-4000-8000-00000000000a"',
    '"abcdef0000004000800000000000000a"',
    '"x"',
    "7",
    "null",
]
UUID_JSON_VALUES += [
    '"abcdef00-0000-4000-8000-00000000000a\\n"',
    '"\\u0061bcdef00-0000-4000-8000-00000000000a"',
]
STRING_JSON_VALUES = [
    '""',
    '" a "',
    '"\\u00e9\\"\\\\\\/"',
    '"\\ud83d\\uded2"',
    '"$1,null"',
    "5",
    "true",
    "null",
    "{}",
    '["a"]',
]
FIELD_VALUES = {
    "event_id": UUID_JSON_VALUES,
    "session_id": UUID_JSON_VALUES,
    "event_time": [
        '"2023-02-29 10:00:00.000"',
        '"2024-01-01 24:00:00.000"',
        '"2024-01-01 23:59:60.000"',
        '"2024-01-01T10:00:00.000"',
        '"2024-01-01 10:00:00"',
        '"2024-01-01 10:00:00.0000"',
        '"2024-1-1 10:00:00.000"',
        '"2024-01-01 10:00:00.000Z"',
        '"1969-12-31 23:59:59.999"',
        '"0000-01-01 00:00:00.000"',
        '"1582-10-10 00:00:00.000"',
        '"9999-12-31 23:59:59.999"',
        "1704103200",
    ],
    "user_id": [
        "0",
        "-0",
        "-1",
        str(2**63 - 1),
        str(2**63),
        str(2**64),
        "5.0",
        "5e0",
        '"5"',
        "true",
        "null",
        "007",
    ],
    "price": [
        "1",
        "0.005",
        "-0.005",
        "2.675",
        "1.005e0",
        "1E2",
        "1e-400",
        "1e400",
        "99999999.994",
        "99999999.995",
    ]
    + [
        "-99999999.99",
        "1000000000",
        '"5"',
        "true",
        "null",
        "[1]",
        "{}",
        "NaN",
        "1.",
        ".5",
        "+1",
    ],
    "referrer": STRING_JSON_VALUES,
    "url": STRING_JSON_VALUES,
    "country": STRING_JSON_VALUES,
}

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "[]",
    "{}",
    f"[{VALID_PAYLOAD}]",
    f" \n{VALID_PAYLOAD}\r\n",
    "﻿" + VALID_PAYLOAD,
]
EDGE_CASE_PAYLOADS += [
    VALID_PAYLOAD + suffix
    for suffix in (
        " x",
        "}",
        "]",
        ",",
        ",1]",
        VALID_PAYLOAD,
        "," + VALID_PAYLOAD,
        "// note",
    )
]
EDGE_CASE_PAYLOADS += [
    VALID_PAYLOAD[:-1] + extra
    for extra in (
        ",}",
        ', "price": "x"}',
        ', "price": 2}',
        ', "url": null}',
        ', "more": {"url": 1, "url": [2]}}',
    )
]
EDGE_CASE_PAYLOADS += [
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace('"url"', '"URL"'),
    VALID_PAYLOAD.replace('"url"', '"\\u0075rl"'),
]


def decode_strictly(payload: str | None) -> dict | str:
    """Return the decoded event, or the rejection reason if the payload is invalid."""
    try:
        fields = json.loads(payload, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    fields = {"referrer": "", "price": 0} | {
        name: value for name, value in fields.items() if value is not None
    }
    if not set(schema.EVENT_COLUMNS) <= set(fields):
        return "missing_field"
    try:
        return {
            name: parse_field_strictly(name, fields[name])
            for name in schema.EVENT_COLUMNS
        }
    except ValueError:
        return "bad_value"


def parse_field_strictly(name: str, value):
    if name == "user_id":
        if type(value) is int and 0 <= value < 2**63:
            return value
    elif name == "price":
        if type(value) in (int, Decimal) and abs(value) < Decimal("99999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    elif isinstance(value, str):
        if name == "event_time":
            timestamp = datetime.fromisoformat(value)
            if len(value) == 23 and timestamp.isoformat(" ", "milliseconds") == value:
                return timestamp.replace(tzinfo=timezone.utc)
        elif not name.endswith("_id"):
            return value
        elif re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value.lower()):
            return value.lower()
    raise ValueError(name)


def assert_matches_strict_decoder(spark, payloads: list[str | None]) -> None:
    decoded_rows = collect_rows(
        decode_messages(make_df(spark, map(message, payloads), schema.MESSAGE_SCHEMA))
    )

    assert len(decoded_rows) == len(payloads)
    for row in decoded_rows:
        actual = row["reason"] or {name: row[name] for name in schema.EVENT_COLUMNS}
        assert actual == decode_strictly(row["payload"]), row["payload"]


def test_fields_are_validated_regardless_of_whitespace(spark):
    payloads = [
        re.sub(rf'(?<="{name}": )[^,}}]+', lambda _, value=value: value, VALID_PAYLOAD)
        for name, values in FIELD_VALUES.items()
        for value in values
    ]
    assert_matches_strict_decoder(
        spark, payloads + [" " + payload for payload in payloads]
    )


def test_payload_must_be_exactly_one_json_object(spark):
    assert_matches_strict_decoder(spark, EDGE_CASE_PAYLOADS)


def test_fuzzed_payloads_match_strict_decoder(spark):
    rng = random.Random(3)

    def mutate_payload() -> str:
        position = rng.randrange(len(VALID_PAYLOAD))
        return (
            VALID_PAYLOAD[:position]
            + rng.choice([*'"\\{}[],:.-e09Ff \t\né', ""])
            + VALID_PAYLOAD[position + rng.randrange(3) :]
        )

    assert_matches_strict_decoder(spark, [mutate_payload() for _ in range(5000)])


def test_pathological_payloads_are_rejected_without_failing_the_job(spark):
    values = [
        "[" * 900 + "]" * 900,
        "[" * 100_000,
        "9" * 5000,
        "1e999999999",
        '"' + "x" * 3_000_000 + '"',
    ]
    payloads = [VALID_PAYLOAD.replace("19.99", value) for value in values] + [
        '{"\\ud800": 1, "\\ud801": 2}'
    ]
    messages_df = make_df(spark, map(message, payloads), schema.MESSAGE_SCHEMA)

    assert decode_messages(messages_df).filter("reason IS NOT NULL").count() == len(
        payloads
    )
    assert message_field_profile(messages_df).collect()


def test_encode_decode_round_trips_events_at_millisecond_precision(spark):
    events = [
        row for row in make_edge_case_events(random.Random(1)) if row["session_id"]
    ]
    truncated_events = [decode_strictly(payload_of(row)) for row in events]
    messages_df = encode_events(make_df(spark, events))

    assert_same_rows(
        decode_valid_events(messages_df),
        make_df(spark, truncated_events, schema.EVENT_SCHEMA),
    )
    for row in collect_rows(messages_df):
        fields = json.loads(row["payload"])
        assert tuple(fields) == schema.EVENT_COLUMNS
        assert row["msg_key"] == fields["session_id"]
        assert "\n" not in row["payload"]


def test_field_profile_counts_top_level_keys_using_last_duplicate_value(spark):
    json_objects = [
        '{"a": 1, "\\u0061": [], "url": null, "": {"inner": 1e400}}',
        '{"a": [true]}',
    ]
    payloads = [*json_objects, '{"a": 1} x', "[1]", None]

    assert rows_of(
        message_field_profile(
            make_df(spark, map(message, payloads), schema.MESSAGE_SCHEMA)
        )
    ) == [
        ("", "object", 1, False),
        ("a", "array", 2, False),
        ("url", "null", 1, True),
    ]
