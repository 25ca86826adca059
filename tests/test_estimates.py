"""Test that approximate aggregates stay within their documented error bounds."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from footfall.plans import audience, live, revenue, traffic
from footfall.reports import kpis
from footfall.reports.audience import (
    channel_audience_overlap,
    daily_audience_sketches,
    weekly_audience,
)
from footfall.reports.revenue import price_quantiles
from footfall.reports.traffic import top_values
from footfall.sources.dataset import Dataset
from tests.support import assert_same_rows, collect_rows, rows_of, run_sql


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.02, abs=2)


def make_high_cardinality_events(spark, sessions: int, users: int):
    """Generate events with more distinct values than a sketch can count exactly."""
    return spark.range(sessions).selectExpr(
        f"id % {users} AS user_id",
        "if(id = 0, '', string(id)) AS session_id",
        "timestamp'2024-05-06' + make_dt_interval(int(id % 7)) AS event_time",
        "'click' AS event_type",
        "if(id % 3 = 0, string(id % 10 * (id % 10) % 10), string(id + 10)) AS url",
        f"if(id < {sessions // 2}, 'a', 'b') AS referrer",
        "'' AS country",
        "0.00 AS price",
    )


def test_user_and_session_counts_are_exact_at_low_cardinality(spark, data_dir):
    counts_sql = """
        SELECT count(*), count(DISTINCT user_id), count(DISTINCT session_id),
               count(*) FILTER (event_type = 'purchase'), coalesce(sum(price) FILTER (event_type = 'purchase'), 0)
        FROM web_events
    """
    [(events, users, sessions, purchases, total)] = rows_of(
        run_sql(data_dir, counts_sql)
    )
    mean = (
        (total / purchases).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if purchases
        else None
    )
    summary = traffic.kpi_summary(spark, data_dir)

    assert rows_of(summary) == [(events, users, sessions, purchases, total, mean)]
    assert_same_rows(
        kpis.kpi_summary(Dataset(spark, data_dir).events(), exact=True), summary
    )
    assert rows_of(traffic.distinct_comparison(spark, data_dir)) == [
        (users, users, sessions, sessions, pytest.approx(sessions, rel=0.05, abs=2))
    ]


def test_distinct_counts_are_exact_at_50k_and_approximate_above(spark):
    assert rows_of(
        kpis.distinct_comparison(
            make_high_cardinality_events(spark, sessions=600_000, users=50_000)
        )
    ) == [
        (
            50_000,
            50_000,
            600_000,
            approx_estimate(600_000),
            pytest.approx(600_000, rel=0.05),
        )
    ]


def test_audience_sketch_union_and_intersection_at_high_cardinality(spark):
    events = make_high_cardinality_events(spark, sessions=600_000, users=400_000)

    assert rows_of(
        weekly_audience(daily_audience_sketches(events)).select("est_users")
    ) == [(approx_estimate(400_000),)]
    assert rows_of(channel_audience_overlap(events)) == [
        ("a", "b", approx_estimate(400_000), pytest.approx(200_000, abs=8_000))
    ]


def test_top_values_are_exact_within_sketch_capacity(spark, data_dir):
    top_values_sql = """
        SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value) AS position,
               value, count(*)
        FROM (UNPIVOT web_events ON url, referrer, country INTO NAME dimension VALUE value)
        GROUP BY dimension, value QUALIFY position <= if(dimension = 'country', 3, 5)
    """
    assert_same_rows(
        traffic.top_values(spark, data_dir), run_sql(data_dir, top_values_sql)
    )


def test_top_values_finds_heavy_hitters_in_long_tailed_data(spark):
    events = make_high_cardinality_events(spark, sessions=300_000, users=1)
    exact = dict(rows_of(events.groupBy("url").count().filter(F.col("count") > 1)))
    estimates = {
        row["value"]: row["est_events"]
        for row in collect_rows(top_values(events))
        if row["dimension"] == "url"
    }

    assert len(estimates) == 5
    assert estimates == pytest.approx({url: exact[url] for url in estimates}, abs=300)
    assert min(exact[url] for url in estimates) >= max(
        count for url, count in exact.items() if url not in estimates
    )


@pytest.mark.parametrize(
    "value",
    ["id", "id % 50000", "if(id % 3 = 0, id % 2, id)"],
    ids=["unique", "flat", "two hot"],
)
def test_top_values_returns_k_values_when_tail_is_uniform(spark, value):
    events = spark.range(300_000).selectExpr(
        *(f"string({value}) AS {name}" for name in ("url", "referrer", "country"))
    )
    exact = dict(rows_of(events.groupBy("url").count()))

    top_rows = collect_rows(top_values(events))

    for dimension, k in {"url": 5, "referrer": 5, "country": 3}.items():
        estimates = {
            row["value"]: row["est_events"]
            for row in top_rows
            if row["dimension"] == dimension
        }
        assert len(estimates) == k
        assert estimates == pytest.approx(
            {name: exact[name] for name in estimates}, abs=300
        )
        assert (
            max(count for name, count in exact.items() if name not in estimates)
            <= min(map(exact.get, estimates)) + 600
        )


def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sorted_prices_sql = "SELECT event_type, list(price ORDER BY price) FROM web_events WHERE price > 0 GROUP BY 1"
    prices_by_type = dict(rows_of(run_sql(data_dir, sorted_prices_sql)))

    for event_type, n, mean, *estimates in rows_of(
        revenue.price_quantiles(spark, data_dir)
    ):
        prices = prices_by_type.pop(event_type)
        assert (n, mean) == (
            len(prices),
            (sum(prices) / n).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]
    assert not prices_by_type


def test_quantile_sketches_stay_accurate_when_merged(spark):
    events = spark.range(1, 1_000_001, numPartitions=40).selectExpr(
        "'sale' AS event_type", "id * 0.01 AS price"
    )

    [(_, n, _, *estimates)] = rows_of(price_quantiles(events))

    assert n == 1_000_000
    assert estimates == pytest.approx([5_000, 9_000, 9_900], abs=30)


def test_weekly_audience(spark, data_dir):
    weekly_sql = "SELECT date_trunc('week', event_time)::DATE, country, count(*), count(DISTINCT user_id) FROM web_events"

    assert rows_of(audience.weekly_audience_from_sketches(spark, data_dir)) == [
        (*exact, approx_estimate(users))
        for *exact, users in rows_of(run_sql(data_dir, f"{weekly_sql} GROUP BY ALL"))
    ]


def test_hourly_uniques(spark, data_dir):
    hourly_sql = """
        SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM web_events GROUP BY ALL
    """
    assert rows_of(live.stream_hourly_uniques(spark, data_dir)) == [
        (*exact, approx_estimate(users), approx_estimate(sessions))
        for *exact, users, sessions in rows_of(run_sql(data_dir, hourly_sql))
    ]


def test_channel_overlap(spark, data_dir):
    top_referrers_sql = "SELECT referrer, list(DISTINCT user_id) FROM web_events GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10"
    users = {
        referrer: set(ids)
        for referrer, ids in rows_of(run_sql(data_dir, top_referrers_sql))
    }

    assert rows_of(audience.channel_audience_overlap(spark, data_dir)) == [
        (a, b, len(users[a] | users[b]), len(users[a] & users[b]))
        for a in users
        for b in users
        if a < b
    ]
