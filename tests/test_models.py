"""Tests that compare the models with simple baselines on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.models.forecast import backtest_hourly_traffic
from footfall.models.propensity import build_session_examples
from footfall.plans import models
from footfall.plans.sessions import SESSION_SUMMARY_SQL
from tests.support import (
    assert_same_rows,
    at,
    make_event,
    make_df,
    collect_rows,
    run_sql,
)

SCORED_SESSIONS_SQL = f"""
WITH sessions AS (
    SELECT *, purchases > 0 AS purchased, started_at < '2024-04-15' AS is_earlier FROM ({SESSION_SUMMARY_SQL})
), rates AS (SELECT device, referrer, avg(purchased::INTEGER) AS rate FROM sessions WHERE is_earlier GROUP BY ALL)
SELECT session_id, purchased, coalesce(rate, (SELECT avg(purchased::INTEGER) FROM sessions WHERE is_earlier)) AS score
FROM sessions LEFT JOIN rates USING (device, referrer) WHERE NOT is_earlier
"""

HOURLY_MEANS_SQL = """
WITH training AS (FROM web_events WHERE event_time < '2024-05-03'),
hours AS (
    SELECT country, unnest(range(TIMESTAMPTZ '2024-05-03', TIMESTAMPTZ '2024-05-10', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT country FROM training)
)
SELECT *,
       (SELECT count(*) FROM web_events WHERE country = hours.country AND date_trunc('hour', event_time) = hour_start)
           AS actual,
       (SELECT count(*) FROM training WHERE country = hours.country AND hour(event_time) = hour(hour_start))
           / (SELECT DATE '2024-05-03' - min(event_time)::DATE FROM training) AS forecast
FROM hours
"""

USER_FEATURES_SQL = """
SELECT user_id, count(DISTINCT session_id), count(*) FILTER (event_type = 'purchase'),
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0), DATE '2024-05-10' - max(event_time)::DATE
FROM web_events GROUP BY user_id
"""


def compute_roc_auc(scored: pd.DataFrame) -> float:
    num_positives = scored.purchased.sum()
    num_negatives = (~scored.purchased).sum()
    return (
        scored.score.rank()[scored.purchased].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def compute_mean_squared_error(forecasts: pd.DataFrame) -> float:
    return ((forecasts.actual - forecasts.forecast) ** 2).mean()


def test_propensity_scores_every_held_out_session(spark, data_dir):
    scored = models.purchase_propensity(spark, data_dir).toArrow()

    assert_same_rows(
        scored.drop_columns("score"),
        run_sql(data_dir, SCORED_SESSIONS_SQL).drop_columns("score"),
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_propensity_auc_exceeds_segment_rate_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = models.purchase_propensity(spark, data_dir).toArrow().to_pandas()

    assert compute_roc_auc(scored) > compute_roc_auc(
        run_sql(data_dir, SCORED_SESSIONS_SQL).to_pandas()
    )


def test_session_features_do_not_leak_future_events(spark):
    past_events = [
        make_event("purchase", "2024-04-20", session=1),
        make_event("page_view", "2024-05-01 09:00", session=2),
    ]
    future_events = [
        make_event(
            "purchase", f"2024-05-0{day} 10:00", session=2, device="tv", price="5"
        )
        for day in (1, 2)
    ]

    expected_df, actual_df = (
        build_session_examples(make_df(spark, events)).drop("purchased")
        for events in (past_events, past_events + future_events)
    )

    assert_same_rows(actual_df, expected_df)


def test_forecast_covers_every_known_country_and_hour(spark, data_dir):
    forecasts = models.hourly_traffic_forecast(spark, data_dir).toArrow()

    assert_same_rows(
        forecasts.drop_columns("forecast"),
        run_sql(data_dir, HOURLY_MEANS_SQL).drop_columns("forecast"),
    )
    assert all(0 <= value < np.inf for value in forecasts["forecast"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_mse_is_within_tolerance_of_hourly_mean_baseline(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    forecasts = models.hourly_traffic_forecast(spark, data_dir).toArrow().to_pandas()

    assert compute_mean_squared_error(forecasts) <= 1.05 * compute_mean_squared_error(
        run_sql(data_dir, HOURLY_MEANS_SQL).to_pandas()
    )


def test_forecast_learns_weekly_seasonality(spark):
    rng, start = random.Random(4), at("2024-04-29")
    evenings = [start + timedelta(days=day, hours=19) for day in range(-56, 7)]
    event_counts = {
        time: (30 if time.weekday() > 4 else 10) + rng.randint(-2, 2)
        for time in evenings
    }
    events_df = make_df(
        spark,
        (
            make_event(when=time)
            for time, count in event_counts.items()
            for _ in range(count)
        ),
    )

    forecasts = {
        row["hour_start"]: row["forecast"]
        for row in collect_rows(backtest_hourly_traffic(events_df, start))
    }

    assert [forecasts.pop(evening) for evening in evenings[-7:]] == pytest.approx(
        [10] * 5 + [30] * 2, abs=2
    )
    assert set(forecasts.values()) == {0}


def test_segments_converge_with_inertia_no_worse_than_revenue_quintiles(
    spark, data_dir
):
    segmented = models.user_segments(spark, data_dir).toArrow()
    assert_same_rows(
        segmented.drop_columns("segment"), run_sql(data_dir, USER_FEATURES_SQL)
    )
    if not segmented.num_rows:
        return

    users = segmented.to_pandas().sort_values(["revenue", "user_id"], ignore_index=True)
    log_features = np.log1p(
        users[["sessions", "purchases", "revenue", "idle_days"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).fillna(0)

    def squared_distances_to_centroid(labels) -> pd.Series:
        return (
            (scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    assigned_distances = squared_distances_to_centroid(users.segment)
    centroids = scaled_features.groupby(users.segment).mean().to_numpy()
    nearest_distances = np.min(
        [((scaled_features - centroid) ** 2).sum(axis=1) for centroid in centroids],
        axis=0,
    )

    assert set(users.segment) <= set(range(5))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= squared_distances_to_centroid(users.index * 5 // len(users)).sum()
    )
    assert (
        users.groupby(
            [scaled_features[feature] for feature in scaled_features]
        ).segment.nunique()
        == 1
    ).all()
