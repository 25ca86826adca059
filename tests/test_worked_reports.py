"""Tests for reports on small inputs with manually calculated expected results."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from footfall import schema
from footfall.reports import audience, conversion, delivery, pages, traffic
from tests.support import NOON, at, make_event, make_df, message, rows_of


def commits(spark, *entries: tuple):
    """Build a DataFrame of offset commits, one second apart, from (group, partition, offset) tuples."""
    rows = [
        dict(
            consumer_group=group,
            partition_no=partition,
            next_offset=offset,
            committed_at=NOON + timedelta(seconds=i),
        )
        for i, (group, partition, offset) in enumerate(entries)
    ]
    return make_df(spark, rows, schema.CONSUMER_COMMIT_SCHEMA)


def test_purchase_attribution_uses_last_touch_within_seven_days(spark):
    events = [
        make_event(when="2024-05-01", referrer="search"),
        make_event(when="2024-05-02", referrer="mail"),
        make_event("purchase", "2024-05-03", price="1"),
        make_event("purchase", "2024-05-09", price="2"),
        make_event("purchase", "2024-05-09 00:00:01", price="4"),
        make_event("purchase", "2024-05-03", price="8", user_id=2),
        make_event("purchase", "2024-05-20", price="16", referrer="social"),
    ]

    attribution_df = conversion.purchase_attribution(make_df(spark, events))

    assert rows_of(attribution_df) == [("", 2, 12), ("mail", 2, 3), ("social", 1, 16)]


def test_channel_rank_ties_for_last_without_purchases_and_is_null_without_views(spark):
    codes_by_channel = {
        "a": "vp",
        "b": "vvp",
        "c": "vvp",
        "d": "v",
        "e": "vv",
        "f": "p",
    }
    events = [
        make_event({"v": "page_view", "p": "purchase"}[code], referrer=channel)
        for channel in codes_by_channel
        for code in codes_by_channel[channel]
    ]

    ranks = rows_of(
        conversion.channel_ranking(make_df(spark, events)).select(
            "referrer", "conversion_rank"
        )
    )

    assert ranks == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4), ("f", None)]


def test_consumer_lag_handles_offset_gaps_and_rewinds(spark):
    ages_in_seconds = {(0, 10): 50, (0, 20): 30, (0, 21): 40, (0, 2**40): 5, (1, 3): 7}
    messages = [
        message(None, *partition_offset, NOON - timedelta(seconds=age))
        for partition_offset, age in ages_in_seconds.items()
    ]
    rewind_commits = [("rewound", 0, 2**40), ("rewound", 0, 20)]
    commits_df = commits(
        spark, ("done", 0, 2**40 + 1), ("done", 1, 4), *rewind_commits, ("far", 0, 99)
    )

    lag_df = delivery.consumer_lag(
        make_df(spark, messages, schema.MESSAGE_SCHEMA), commits_df, NOON
    ).drop("oldest_unread_at")

    assert rows_of(lag_df) == [
        ("done", 0, 2**40 + 1, 0, 0),
        ("done", 1, 4, 0, 0),
        ("far", 0, 99, 1, 5),
        ("far", 1, None, 1, 7),
        ("rewound", 0, 20, 3, 40),
        ("rewound", 1, None, 1, 7),
    ]


def test_delivery_audit_classifies_lost_surplus_and_pending_events(spark):
    delivered, lost, surplus, pending, never_sent = (make_event() for _ in range(5))
    messages = [
        message(event, offset=offset)
        for offset, event in enumerate([delivered, lost, lost, surplus, pending])
    ]
    stored_df = make_df(spark, [delivered, lost, surplus, surplus, never_sent])
    commits_df = commits(spark, ("loader", 0, 4))

    audit_df = delivery.delivery_audit(
        make_df(spark, messages, schema.MESSAGE_SCHEMA), commits_df, stored_df, "loader"
    )

    assert rows_of(audit_df) == [
        (lost["event_id"], 2, 2, 1, "lost"),
        (surplus["event_id"], 1, 1, 2, "surplus"),
        (pending["event_id"], 1, 0, 0, "pending"),
    ]


def test_page_performance_counts_entries_exits_and_bounces(spark):
    urls_by_session = {1: ["/", "/item", "/"], 2: ["/item"], 3: ["/", "/item"]}
    events = [
        make_event(when=step, session=session, url=url)
        for session, urls in urls_by_session.items()
        for step, url in enumerate(urls)
    ]
    events += [
        make_event("purchase", 9, session=3, url="/pay"),
        make_event("click", 9, session=2, url="/other"),
    ]

    performance_df = pages.page_performance(make_df(spark, events))

    assert rows_of(performance_df) == [
        ("/", 3, 2, 2, 1, 0, 1),
        ("/item", 3, 3, 1, 2, 1, 0),
    ]


def test_cohort_retention_weeks_start_on_monday(spark):
    days_by_user = {
        1: ["04-01", "04-07", "04-08", "04-22"],
        2: ["04-07"],
        3: ["04-08", "04-15"],
    }
    events = [
        make_event(when=f"2024-{day}", user_id=user_id)
        for user_id in days_by_user
        for day in days_by_user[user_id]
    ]

    cohorts = [
        row[:3] for row in rows_of(audience.cohort_retention(make_df(spark, events)))
    ]

    first_week = date(2024, 4, 1)
    second_week = date(2024, 4, 8)
    assert cohorts == [
        (first_week, 0, 2),
        (first_week, 1, 1),
        (first_week, 3, 1),
        (second_week, 0, 1),
        (second_week, 1, 1),
    ]


def test_gap_filling_to_far_future_event_is_distributed_across_tasks(spark):
    minutes_df = traffic.gap_filled_minutes(
        make_df(spark, [make_event(), make_event("purchase", "2028-01-01")]), NOON
    )

    totals_df = minutes_df.agg(F.count("*"), F.sum("events"), F.sum("purchases"))

    assert rows_of(totals_df) == [
        ((at("2028-01-01") - NOON) // timedelta(minutes=1) + 1, 2, 1)
    ]
    assert (
        "RoundRobinPartitioning(8)"
        in totals_df._jdf.queryExecution().executedPlan().toString()
    )
