"""Headline figures, exact and estimated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import (
    count_sum,
    is_purchase,
    mean_price,
    money_sum,
    purchase_revenue,
)
from footfall.functions.sketches import (
    SMALL_HLL_LG_K,
    hll_sketch,
    merged_theta_sketch,
    theta_sketch,
)
from footfall.operators.sketches import tree_aggregate


def kpi_summary(events: DataFrame, exact: bool = False) -> DataFrame:
    """Events, users, sessions, purchases, revenue and order value from one scan.

    Unless `exact`, users and sessions come from sketches and no ids are shuffled.
    """
    if exact:
        return _aggregate_exact_kpis(events)
    totals = tree_aggregate(
        events,
        [],
        total_events=(F.count("*"), count_sum),
        unique_users=(theta_sketch("user_id"), merged_theta_sketch),
        sessions=(theta_sketch("session_id"), merged_theta_sketch),
        purchases=(F.count_if(is_purchase()), count_sum),
        revenue=(purchase_revenue(), money_sum),
    )
    estimates = {
        name: F.theta_sketch_estimate(name) for name in ("unique_users", "sessions")
    }
    return totals.withColumns(
        {**estimates, "avg_order_value": mean_price("revenue", "purchases")}
    )


def daily_kpis_exact(events: DataFrame) -> DataFrame:
    """The exact headline figures of every day; a session that crosses midnight counts on both days."""
    return _aggregate_exact_kpis(
        events.withColumn("event_day", F.to_date("event_time")), "event_day"
    )


def distinct_comparison(events: DataFrame) -> DataFrame:
    """Exact numbers of users and sessions beside their independently made estimates."""
    sketches = tree_aggregate(
        events,
        [],
        users=(theta_sketch("user_id"), merged_theta_sketch),
        sessions=(theta_sketch("session_id"), merged_theta_sketch),
        small_sessions=(hll_sketch("session_id", SMALL_HLL_LG_K), F.hll_union_agg),
    )
    exact = (
        _aggregate_exact_kpis(events)
        .select(F.struct("unique_users", "sessions"))
        .scalar()
    )
    return sketches.withColumn("exact", exact).select(
        F.col("exact.unique_users").alias("users_exact"),
        F.theta_sketch_estimate("users").alias("users_approx"),
        F.col("exact.sessions").alias("sessions_exact"),
        F.theta_sketch_estimate("sessions").alias("sessions_approx"),
        F.hll_sketch_estimate("small_sessions").alias("sessions_hll"),
    )


def _aggregate_exact_kpis(events: DataFrame, *keys: str) -> DataFrame:
    # Two distinct counts triple their input, so it is first reduced to one row per user and session.
    visits = events.groupBy(*keys, "user_id", "session_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_purchase()).alias("purchases"),
        purchase_revenue().alias("revenue"),
    )
    totals = visits.groupBy(*keys).agg(
        count_sum("events").alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("sessions"),
        count_sum("purchases").alias("purchases"),
        money_sum("revenue").alias("revenue"),
    )
    return totals.withColumn("avg_order_value", mean_price("revenue", "purchases"))
