"""Conversion reports by device and acquisition channel. Conversion rate is purchases per page view."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import (
    conversion_rate,
    is_purchase,
    is_view,
    money_sum,
    view_and_purchase_counts,
)
from footfall.operators.as_of import as_of_join
from footfall.operators.factors import fit_rates
from footfall.operators.markov import compute_removal_effects
from footfall.operators.ranks import descending_ranks
from footfall.operators.timeline import Timeline, lead
from footfall.reports.sessions import first_event
from footfall.reports.traffic import SEGMENT_DIMENSIONS
from footfall.schema import DIRECT_REFERRER
from footfall.scratch import materialize


def conversion_by_device(events: DataFrame) -> DataFrame:
    """Return each device's conversion rate and its gap to the highest rate, flagging the lowest."""
    rate = F.col("conversion")
    devices = _aggregate_conversion(events, "device")
    rate_bounds = devices.agg(
        F.struct(F.max(rate).alias("best"), F.min(rate).alias("worst"))
    ).scalar()
    return devices.withColumn("extremes", rate_bounds).select(
        *devices.columns,
        (F.col("extremes.best") - rate).alias("gap_to_best"),
        F.coalesce(rate == F.col("extremes.worst"), F.lit(False)).alias("is_weakest"),
    )


def channel_ranking(events: DataFrame) -> DataFrame:
    """Rank referrers by conversion rate. Ties share a rank, and the empty referrer is labelled "direct"."""
    channels = materialize(_aggregate_conversion(events, "referrer"))
    label = F.when(F.col("referrer") == DIRECT_REFERRER, "direct").otherwise(
        F.col("referrer")
    )
    # Long-tail referrers all have a zero or null rate, so handle them outside the join to avoid skew.
    has_conversions = F.coalesce(F.col("conversion") > 0, F.lit(False))
    converting = channels.filter(has_conversions)
    ranked = converting.join(
        descending_ranks(converting, "conversion", "conversion_rank"), "conversion"
    )
    last_rank = F.when(
        F.col("conversion") == 0, converting.agg(F.count("*") + 1).scalar()
    )
    return ranked.unionByName(
        channels.filter(~has_conversions).withColumn("conversion_rank", last_rank)
    ).select(
        "referrer",
        label.alias("channel"),
        "page_views",
        "purchases",
        "conversion",
        "conversion_rank",
    )


def conversion_factors(events: DataFrame) -> DataFrame:
    """Model conversion rate per device, referrer and country as the product of three fitted factors.

    Estimates for segments with few views draw on data from other segments that share a dimension value.
    """
    segments = (
        events.filter(is_view() | is_purchase())
        .groupBy(*SEGMENT_DIMENSIONS)
        .agg(*view_and_purchase_counts())
        .filter(F.col("page_views") > 0)
    )
    fitted = fit_rates(
        segments, SEGMENT_DIMENSIONS, trials="page_views", outcomes="purchases"
    )
    return fitted.withColumnRenamed("rate", "fitted_conversion")


def purchase_attribution(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute purchases and revenue to the buyer's last non-direct referrer within `lookback`, else to direct."""
    purchases = as_of_join(
        events,
        "user_id",
        F.col("event_time"),
        seeker=is_purchase(),
        candidate=F.col("referrer") != DIRECT_REFERRER,
        keep=["event_time", "price"],
        value=F.col("referrer"),
    )
    within_lookback = F.col("matched_time") >= F.col("event_time") - lookback
    referrer = (
        F.when(within_lookback, F.col("matched_value"))
        .otherwise(DIRECT_REFERRER)
        .alias("referrer")
    )
    return purchases.groupBy(referrer).agg(
        F.count("*").alias("purchases"), money_sum("price").alias("revenue")
    )


def channel_removal_effect(events: DataFrame) -> DataFrame:
    """Compute each referrer's Markov removal effect: the drop in journey conversion probability without it.

    Each session is one touchpoint. A user's touchpoints form journeys, which convert on a purchase or end
    unconverted after the user's last touchpoint.
    """
    touchpoints = materialize(
        events.groupBy("session_id")
        .agg(
            first_event(through="referrer").alias("first"),
            F.bool_or(is_purchase()).alias("success"),
        )
        .select(
            "first.user_id",
            "first.event_time",
            "session_id",
            "first.referrer",
            "success",
        )
    )
    journeys = Timeline.of(touchpoints, ["user_id"], ["event_time", "session_id"]).add(
        next_referrer=lead("referrer")
    )
    transitions = journeys.rows.select(
        F.col("referrer").alias("state"),
        F.when(~F.col("success"), F.col("next_referrer")).alias("next_state"),
        "success",
    )
    return compute_removal_effects(transitions).withColumnsRenamed(
        {"state": "referrer", "moves": "touches"}
    )


def _aggregate_conversion(events: DataFrame, dimension: str) -> DataFrame:
    return (
        events.groupBy(dimension)
        .agg(*view_and_purchase_counts())
        .withColumn("conversion", conversion_rate())
    )
