"""Test that live views converge to the batch result despite out-of-order events, crashes and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest

from footfall import schema
from footfall.errors import TableError
from footfall.plans import live
from footfall.plans.rollup import read_minute_rollup
from footfall.plans.snapshot import SNAPSHOT_TIME
from footfall.sources.warehouse import Warehouse
from footfall.streaming import journeys, views
from footfall.upkeep.inserts import insert_events
from footfall.upkeep.rollup import enable_rollup
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    crash_when_publishing,
    write_stream_file,
    make_event,
    make_df,
    collect_rows,
    rows_of,
    run_sql,
)


class FixedClockAlerts(views.TrafficAlerts):
    def __init__(self, warehouse):
        super().__init__(warehouse, clock=lambda: SNAPSHOT_TIME)


BATCH_SQL_BY_VIEW = {
    views.MinuteTotals: live.MAINTAIN_MINUTE_ROLLUP_SQL,
    views.UserLatest: live.STREAM_USER_LATEST_SQL,
    views.SlidingRevenue: live.STREAM_SLIDING_REVENUE_SQL,
    views.HourlyUniques: """
        SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM web_events GROUP BY ALL
    """,
    views.DeduplicatedEvents: """
        SELECT DISTINCT * EXCLUDE (inserted_at), strftime(event_time, '%Y%m')::INTEGER FROM web_events
    """,
    FixedClockAlerts: live.STREAM_TRAFFIC_ALERTS_SQL,
    journeys.UserVisits: live.STREAM_USER_VISITS_SQL,
    journeys.CheckoutWaits: live.STREAM_CART_TO_PURCHASE_SQL,
    journeys.DailyFunnel: live.STREAM_SESSION_FUNNEL_SQL,
}


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes a batch of events, restarts the view on pending files, and reads its result."""

    def process_batch(view_class, events):
        write_stream_file(tmp_path / "inserts", events, schema.EVENT_SCHEMA)
        reader = spark.readStream.schema(schema.EVENT_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        view = view_class(Warehouse(spark, warehouse.path))
        view.follow(reader.parquet(str(tmp_path / "inserts"))).awaitTermination()
        return view.read()

    return process_batch


@pytest.mark.parametrize("view", BATCH_SQL_BY_VIEW, ids=lambda view: view.name)
def test_matches_batch_result_with_out_of_order_events_and_crashes(
    feed, awkward_data, view
):
    events = collect_rows(run_sql(awkward_data, "FROM web_events"))
    random.Random(view.name).shuffle(events)

    with crash_when_publishing(view.name, after=True):
        feed(view, events[:300])
    with crash_when_publishing(view.name):
        feed(view, events[300:-40])

    assert_same_rows(
        feed(view, events[-40:]), run_sql(awkward_data, BATCH_SQL_BY_VIEW[view])
    )


def test_views_handle_year_one_timestamps(feed):
    events = [
        make_event("add_to_cart", "0001-01-01 00:00"),
        make_event("purchase", "0001-01-01 00:01"),
    ]

    assert rows_of(feed(journeys.UserVisits, events).select("events")) == [(2,)]
    assert rows_of(feed(journeys.CheckoutWaits, events).select("wait_ms")) == [
        (60_000,)
    ]
    assert rows_of(feed(FixedClockAlerts, events).select("alert")) == [("drop",)]


def test_late_event_merges_two_visits(feed):
    assert (
        feed(
            journeys.UserVisits,
            [make_event(when=0), make_event(when=3600), make_event(when=5400.001)],
        ).count()
        == 3
    )

    visits = feed(journeys.UserVisits, [make_event("purchase", 1800, price="4")])

    assert rows_of(visits.select("events", "revenue")) == [(1, 0), (3, 4)]


def test_late_page_view_updates_session_funnel_level_and_day(feed):
    steps = [
        make_event("add_to_cart", "2024-05-02 00:10"),
        make_event("purchase", "2024-05-02 00:59:59.9"),
    ]
    assert rows_of(feed(journeys.DailyFunnel, steps).select("level")) == [(0,)]

    with crash_when_publishing("daily_funnel_sessions"):
        feed(journeys.DailyFunnel, [make_event("page_view", "2024-05-01 23:59:59")])

    assert rows_of(feed(journeys.DailyFunnel, [])) == [(NOON.date(), 3, 1)]


def test_late_add_to_cart_replaces_earlier_match(feed):
    assert feed(
        journeys.CheckoutWaits,
        [make_event("purchase", 3600), make_event("add_to_cart", -0.001)],
    ).isEmpty()
    assert rows_of(
        feed(journeys.CheckoutWaits, [make_event("add_to_cart", 0)]).select("wait_ms")
    ) == [(3_600_000,)]
    assert rows_of(
        feed(journeys.CheckoutWaits, [make_event("add_to_cart", 3599.9985)]).select(
            "wait_ms"
        )
    ) == [(1,)]


@pytest.mark.parametrize(
    "view",
    [
        views.DeduplicatedEvents,
        journeys.UserVisits,
        journeys.CheckoutWaits,
        journeys.DailyFunnel,
    ],
)
def test_very_late_event_does_not_scan_intermediate_partitions(
    spark, feed, warehouse, view
):
    def make_journey(day: int) -> list[dict]:
        return [
            make_event(event_type, f"2024-05-{day} 12:00", session=day)
            for event_type in ("page_view", "add_to_cart", "purchase")
        ]

    feed(view, [*make_journey(10), *make_journey(15), *make_journey(20)])
    intermediate_files = list(
        Path(warehouse.path).glob(
            f"*/*/part={(date(2024, 5, 15) - date(1970, 1, 1)).days}/*.parquet"
        )
    )
    for file in intermediate_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")

    feed(view, [*make_journey(10), *make_journey(20)])

    assert intermediate_files


def test_visit_spanning_midnight_extends_in_both_directions(feed):
    feed(
        journeys.UserVisits,
        [make_event(when=f"2024-05-02 00:{minute}") for minute in (10, 35, 59)],
    )
    feed(
        journeys.UserVisits,
        [make_event(when=f"2024-05-01 23:{minute}") for minute in (15, 45)],
    )

    visits = feed(journeys.UserVisits, [make_event(when="2024-05-02 01:20")])

    assert rows_of(visits.select("visit_start", "events")) == [
        (at("2024-05-01 23:15"), 6)
    ]


def test_live_rollup_serves_dashboard_and_rejects_second_writer(
    spark, feed, warehouse, tmp_path
):
    feed(views.MinuteTotals, [make_event(), make_event()])
    insert_events(warehouse, make_df(spark, [make_event()]))

    assert rows_of(read_minute_rollup(spark, warehouse.path).select("events")) == [(2,)]
    with pytest.raises(TableError):
        enable_rollup(warehouse)

    rollup_warehouse = Warehouse(spark, str(tmp_path / "loaded"))
    enable_rollup(rollup_warehouse)
    with pytest.raises(TableError):
        views.MinuteTotals(rollup_warehouse).follow(
            spark.readStream.schema(schema.EVENT_SCHEMA).parquet(
                str(tmp_path / "inserts")
            )
        )
