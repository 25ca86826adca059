"""Test reports against manually calculated results for six hand-written sessions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from footfall.functions.measures import mean_price
from footfall.functions.text import format_quantity
from footfall.reports import audience, funnels, kpis, sessions, traffic
from tests.support import at, make_event, make_df, rows_of

# Maps each scenario to (user_id, [(event_type, event_time, price), ...]).
SESSIONS = {
    "takes exactly an hour once milliseconds are dropped": (
        1,
        [
            ("page_view", "01-31 10:00:00.9", 0),
            ("add_to_cart", "01-31 10:00:01.1", 10),
            ("purchase", "01-31 11:00:00.95", 10),
        ],
    ),
    "buys a second too late": (
        2,
        [
            ("page_view", "01-31 12:00", 0),
            ("add_to_cart", "01-31 12:30", 20),
            ("purchase", "01-31 13:00:01", 20),
        ],
    ),
    "succeeds from its second view": (
        1,
        [
            ("page_view", "02-01 08:00", 0),
            ("page_view", "02-01 09:30", 0),
            ("add_to_cart", "02-01 09:40", 30),
            ("purchase", "02-01 09:50", 30.5),
        ],
    ),
    "goes backwards": (
        3,
        [
            ("purchase", "02-01 09:00", 40),
            ("add_to_cart", "02-01 09:01", 40),
            ("page_view", "02-01 09:03", 0),
        ],
    ),
    "never views": (2, [("click", "02-03 00:00", 0)]),
    "carts and views in one second": (
        3,
        [("add_to_cart", "02-03 00:03:00.1", 6), ("page_view", "02-03 00:03:00.5", 0)],
    ),
}
AS_OF = at("2024-02-03 00:30")


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        make_event(
            event_type,
            f"2024-{event_time}",
            session=session,
            user_id=user_id,
            price=price,
        )
        for session, (user_id, steps) in enumerate(SESSIONS.values())
        for event_type, event_time, price in steps
    ]
    return make_df(spark, rows)


def test_funnel(events):
    assert [
        level for _, level, _ in rows_of(funnels.session_funnel_levels(events))
    ] == [3, 2, 3, 1, 0, 2]
    assert rows_of(funnels.stage_reach(events)) == [(5, 5, 4)]
    assert rows_of(
        funnels.abandoned_carts(events, AS_OF).select("carts", "cart_value")
    ) == [(1, 40)]


def test_table_wide_sequences_can_span_sessions(events):
    assert rows_of(sessions.view_purchase_sequences(events)) == [(4,)]
    assert [count for _, count in rows_of(sessions.session_sequences(events))] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_gaps_use_timestamps_truncated_to_seconds(events):
    assert [row[-1] for row in rows_of(sessions.session_steps(events))[:3]] == [
        None,
        1,
        3599,
    ]
    assert [row[-1] for row in rows_of(sessions.busiest_session_timeline(events))] == [
        None,
        5400,
        600,
        600,
    ]


def test_kpi_summary_and_retention_curve(events):
    assert rows_of(kpis.kpi_summary(events)) == [
        (16, 3, 6, 4, Decimal("100.50"), Decimal("25.13"))
    ]
    assert rows_of(audience.retention_curve(events)) == [(0, 3), (1, 1), (2, 1), (3, 1)]


def test_ingestion_lag_and_gap_filled_minutes(events):
    assert traffic.ingestion_lag(events, AS_OF).first().seconds_behind == 1620
    assert [
        row.events for row in traffic.gap_filled_minutes(events, AS_OF).collect()
    ] == [1, 0, 0, 2]


def test_format_quantity(spark):
    expected = {
        0: "0.00",
        999: "999.00",
        1_005: "1.01 thousand",
        999_999: "1000.00 thousand",
        5_000_000: "5.00 million",
        2_344_999_999: "2.34 billion",
        10**15: "1000.00 trillion",
    }
    counts = spark.range(1).select(F.explode(F.lit(list(expected))).alias("n"))

    assert dict(rows_of(counts.select("n", format_quantity(F.col("n"))))) == expected


def test_mean_price_just_below_half_a_cent_rounds_down(spark):
    means = [
        mean_price(F.lit(Decimal(total)), F.lit(2_000_000))
        for total in ("9999.99", "10000.00", "-10000.00")
    ]

    assert tuple(spark.range(1).select(means).first()) == (
        0,
        Decimal("0.01"),
        Decimal("-0.01"),
    )
