"""Revenue reports by country and time, with price distributions and revenue concentration across users."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.measures import (
    count_sum,
    is_purchase,
    mean_price,
    money_sum,
    purchase_revenue,
)
from footfall.functions.times import month_key
from footfall.operators.ranks import exact_quantiles, concentration_curve
from footfall.operators.sketches import tree_aggregate
from footfall.scratch import materialize
from footfall.sources.warehouse import filter_events_since
from footfall.upkeep.retention import expires_at

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2048


def revenue_by_country(events: DataFrame) -> DataFrame:
    """Return revenue and purchase count per country, highest revenue first."""
    return (
        events.filter(is_purchase())
        .groupBy("country")
        .agg(money_sum("price").alias("revenue"), F.count("*").alias("purchases"))
        .orderBy(F.desc("revenue"), "country")
    )


def recent_purchases(
    events: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=14)
) -> DataFrame:
    """Return recent paid purchases with their expiry times. A stored table's older monthly partitions are pruned."""
    return (
        filter_events_since(events, as_of - lookback)
        .filter(is_purchase() & (F.col("price") > 0))
        .select("event_id", "event_time", "user_id", "country", "url", "price")
        .withColumns(
            {
                "event_day": F.to_date("event_time"),
                "event_month": month_key("event_time"),
                "expires_at": expires_at(),
            }
        )
    )


def purchases_by_hour(events: DataFrame) -> DataFrame:
    """Count purchases for each of the 24 UTC hours of the day, flagging the highest and lowest counts."""
    purchases = events.filter(is_purchase()).select(
        F.hour("event_time").alias("hour_of_day"), F.lit(1).alias("count")
    )
    hour_spine = events.sparkSession.range(0, 24, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    hourly_counts = (
        purchases.union(hour_spine)
        .groupBy("hour_of_day")
        .agg(F.sum("count").alias("purchases"))
    )
    global_window = Window.partitionBy()
    return hourly_counts.select(
        "*",
        (F.col("purchases") == F.max("purchases").over(global_window)).alias("is_best"),
        (F.col("purchases") == F.min("purchases").over(global_window)).alias(
            "is_worst"
        ),
    )


def price_quantiles(
    events: DataFrame, quantiles: Mapping[str, float] = PRICE_QUANTILES
) -> DataFrame:
    """Return the count, mean and approximate quantiles of positive prices per event type."""
    cents = (F.col("price") * 100).cast("long")
    totals = tree_aggregate(
        events.filter(F.col("price") > 0),
        ["event_type"],
        n=(F.count("*"), F.sum),
        total=(F.sum("price"), F.sum),
        sketch=(
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE),
            F.kll_merge_agg_bigint,
        ),
    )

    def estimate_quantile(prob: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(prob)).cast(
                "decimal(12,0)"
            )
            / 100
        ).cast(schema.PRICE)

    return totals.select(
        "event_type",
        "n",
        mean_price("total", "n").alias("avg_price"),
        *[estimate_quantile(prob).alias(name) for name, prob in quantiles.items()],
    ).orderBy(F.desc("n"), "event_type")


def price_quantiles_exact(
    events: DataFrame, quantiles: Mapping[str, float] = PRICE_QUANTILES
) -> DataFrame:
    """Return exact, interpolated quantiles of positive prices per event type."""
    return exact_quantiles(
        events.filter(F.col("price") > 0), ["event_type"], "price", quantiles
    )


def revenue_concentration(events: DataFrame, top_percent: int = 1) -> DataFrame:
    """Return the revenue share of the top `top_percent` percent of users. The user count includes non-buyers."""
    user_revenue = materialize(_aggregate_user_revenue(events))
    top_totals = concentration_curve(user_revenue, "revenue", points=100).filter(
        F.col("point") == top_percent
    )
    combined = user_revenue.unionByName(
        top_totals.select("top_rows", "top_sum"), allowMissingColumns=True
    )
    return combined.agg(
        F.count("revenue").alias("users"),
        F.count_if("has_bought").alias("buyers"),
        money_sum("revenue").alias("revenue"),
        count_sum("top_rows").alias("top_users"),
        money_sum("top_sum").alias("top_revenue"),
    ).withColumn("top_share", _safe_divide("top_revenue", "revenue"))


def revenue_curve(events: DataFrame) -> DataFrame:
    """Return the cumulative revenue of the top 1, 2, ... 100 percent of users."""
    percentiles = events.sparkSession.range(1, 101, numPartitions=1).select(
        F.col("id").cast("int").alias("point")
    )
    return (
        concentration_curve(_aggregate_user_revenue(events), "revenue", points=100)
        .unionByName(percentiles, allowMissingColumns=True)
        .groupBy(F.col("point").alias("user_percentile"))
        .agg(
            count_sum("top_rows").alias("users"),
            money_sum("top_sum").alias("cumulative_revenue"),
            money_sum("all_sum").alias("all_revenue"),
        )
        .withColumn(
            "cumulative_share", _safe_divide("cumulative_revenue", "all_revenue")
        )
        .drop("all_revenue")
        .orderBy("user_percentile")
    )


def _aggregate_user_revenue(events: DataFrame) -> DataFrame:
    agg_exprs = (
        purchase_revenue().alias("revenue"),
        F.bool_or(is_purchase()).alias("has_bought"),
    )
    return events.groupBy("user_id").agg(*agg_exprs).drop("user_id")


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )
