"""Synthetic edge-case dataset with ties, duplicates, boundary timestamps and unusual strings."""

import random
from datetime import timedelta
from decimal import Decimal

from footfall.plans.snapshot import SNAPSHOT_TIME
from tests.support import at, make_event, message, payload_of, uuid_from_int

# Sessions start at time boundaries used by the plans, and event offsets fall on or next to other boundaries.
_START_TIMES = [
    "2023-12-31 23:59:59",
    "2024-02-10 18:00:00",
    "2024-02-29 23:30:00",
    "2024-03-31 23:59:59",
    "2024-04-14 23:00:00",
    "2024-04-26 18:00:00",
    "2024-05-02 23:00:00",
    "2024-05-09 23:59:59",
    "2024-05-10 16:00:00",
    "2024-05-10 17:00:00",
]
_SECOND_OFFSETS = [0, 0, 0, 1, 60, 1800, 3599, 3600, 3601, 86400, 604800]
_MICROSECONDS = [0, 0, 1, 100_000, 900_000, 999_999]
_EVENT_TYPES = (
    ["page_view"] * 4
    + ["add_to_cart", "purchase"] * 2
    + ["click", "Purchase", "click ", ""]
)
_URLS = [
    "/",
    "/a",
    "/A",
    "/a ",
    "",
    "/café",
    "/café",
    '/"q"\\\n',
    "/\U0001f6d2",
    "/￮",
    "/" + "x" * 6000,
]
_REFERRERS = ["", "", "direct", " ", "search", "social", "über"]
_PRICES = ["0", "0.01", "-5.00", "10.00", "10.01", "19.99", "99999999.99"]
_USER_IDS = [0, 2**63 - 1, 2**32, *range(1, 40)]

_SKEWED_SESSION = 1


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    events = make_edge_case_events(rng)
    messages = _make_messages(rng, events)
    return {
        "web_events": events,
        "topic_messages": messages,
        "consumer_commits": _make_commits(),
        "minute_partials": _make_partials(rng, events),
        "query_log": _make_query_log(rng),
        "message_corrections": _make_corrections(rng, messages, events),
    }


def make_edge_case_events(rng: random.Random) -> list[dict]:
    """Events in random order; one session, which includes a pile of copies of one row, holds over a third."""
    events = []
    for session in [_SKEWED_SESSION] * 30 + list(range(2, 90)):
        start = at(rng.choice(_START_TIMES))
        session_visitor = _make_visitor(rng) | (
            {"user_id": 7} if session == _SKEWED_SESSION else {}
        )
        for _ in range(rng.randint(1, 9)):
            event_time = start + timedelta(
                seconds=rng.choice(_SECOND_OFFSETS),
                microseconds=rng.choice(_MICROSECONDS),
            )
            columns = {
                "event_id": uuid_from_int(0xABC000 + rng.randrange(3000)),
                "url": rng.choice(_URLS),
                "inserted_at": event_time
                + timedelta(seconds=rng.choice([-1, *_SECOND_OFFSETS])),
                **(_make_visitor(rng) if rng.random() < 0.04 else session_visitor),
                **({"session_id": ""} if rng.random() < 0.02 else {}),
            }
            events.append(
                make_event(
                    rng.choice(_EVENT_TYPES),
                    event_time,
                    session=session,
                    price=rng.choice(_PRICES),
                    **columns,
                )
            )
    events += [
        make_event(
            "page_view",
            "2024-04-20 10:00:00.5",
            session=_SKEWED_SESSION,
            user_id=7,
            referrer="search",
        )
    ] * 90
    events += [row | {"inserted_at": SNAPSHOT_TIME} for row in rng.sample(events, 20)]
    events.append(
        make_event(
            "purchase", session=99, price="1.00", device="kiosk", referrer="no views"
        )
    )
    rng.shuffle(events)
    return events


def _make_visitor(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice(_USER_IDS),
        "referrer": rng.choice(_REFERRERS),
        "device": rng.choice(["desktop", "mobile", "Mobile", ""]),
        "country": rng.choice(["DE", "NA", "NO", ""]),
    }


def _make_messages(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    new_events = [
        row | {"event_id": uuid_from_int(0xDEF000 + rng.randrange(60)).upper()}
        for row in stored_events[:80]
    ]
    malformed_payloads = [
        None,
        "",
        "{}",
        "[]",
        "null",
        payload_of(stored_events[0])[:-1],
        payload_of(stored_events[0]) + "}",
    ]
    contents = rng.choices(stored_events, k=150) + new_events + malformed_payloads
    rng.shuffle(contents)
    messages = [
        message(
            content,
            rng.randrange(3),
            2**32 + 3 * index,
            SNAPSHOT_TIME - timedelta(hours=rng.randrange(12)),
        )
        for index, content in enumerate(contents)
    ]
    return [*messages, message("only rubbish here", partition=9)]


def _make_corrections(
    rng: random.Random, messages: list[dict], events: list[dict]
) -> list[dict]:
    """Return several corrections each for most short malformed messages and a few valid ones, with some duplicates."""
    target_messages = [row for row in messages if len(row["payload"] or "") < 20][
        1:
    ] + messages[:2]
    corrections = [
        {
            "correction_id": 2**40 - 4 * index - attempt,
            "partition_no": target["partition_no"],
            "log_offset": target["log_offset"],
            "corrected_at": SNAPSHOT_TIME - timedelta(hours=rng.randrange(2)),
            "payload": rng.choice([None, "{}", *map(payload_of, events[: 3 * index])]),
        }
        for index, target in enumerate(target_messages)
        for attempt in range(4)
    ]
    return corrections + corrections[::3]


def _make_commits() -> list[dict]:
    commits = [
        ("table_loader", 0, 600, "2024-05-09"),
        ("table_loader", 0, 300, "2024-05-10"),
        ("table_loader", 1, 150, "2024-05-10"),
        ("table_loader", 1, 451, "2024-05-10"),
        ("table_loader", 1, 451, "2024-05-10"),
        ("Table_Loader", 2, 9999, "2024-05-10"),
        ("elsewhere", 77, 1, "2024-05-10"),
    ]
    return [
        {
            "consumer_group": group,
            "partition_no": partition,
            "next_offset": 2**32 + offset,
            "committed_at": at(day),
        }
        for group, partition, offset, day in commits
    ]


def _make_partials(rng: random.Random, events: list[dict]) -> list[dict]:
    return [
        {
            "minute_start": row["event_time"].replace(second=0, microsecond=0),
            "event_type": "phantom" if rng.random() < 0.02 else row["event_type"],
            "event_count": 1,
            "revenue": Decimal("0.03") if rng.random() < 0.05 else row["price"],
        }
        for row in events
        for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0])
    ]


def _make_query_log(rng: random.Random) -> list[dict]:
    statements = [
        {
            "query_id": str(rng.randrange(30)),
            "started_at": SNAPSHOT_TIME
            + timedelta(seconds=rng.choice([-7200.001, -7200, -60, 60])),
            "kind": rng.choice(
                ["select", "select", "SELECT", "insert", "unknown", None]
            ),
            "duration_ms": rng.choice([None, 0, 7, 1500]),
            "rows_read": rng.choice([None, 0, 2**40]),
            "bytes_read": None,
            "main_table": rng.choice(["web_events", "minute_partials", None]),
        }
        for _ in range(80)
    ]
    return statements + statements[:15]
