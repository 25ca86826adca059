"""User activity, retention and audience reports.

Window functions run on one row per user and day or week, so the date range bounds the partition size even for
the most active users.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.measures import purchase_revenue
from footfall.functions.sketches import (
    THETA_LG_NOM_ENTRIES,
    hll_sketch,
    merged_theta_sketch,
    theta_sketch,
)
from footfall.functions.times import week_start
from footfall.operators.components import connected_components
from footfall.operators.sketches import tree_aggregate
from footfall.operators.skew import with_group_totals
from footfall.scratch import materialize

# Trailing window length in days for each active-user column of `rolling_active_users`.
ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def latest_user_activity(events: DataFrame) -> DataFrame:
    """Return each user's event count and the page, device and time of their latest event. Supports streaming input."""
    users = events.groupBy("user_id").agg(
        _latest_event_struct().alias("last"), F.count("*").alias("events")
    )
    return _flatten_latest_event(users)


def most_recent_users(events: DataFrame, count: int = 10) -> DataFrame:
    """Return `latest_user_activity` for the `count` most recently seen users.

    The users are selected first so that page details are only read for them.
    """
    recent_users = (
        events.groupBy("user_id")
        .agg(F.max("event_time").alias("event_time"), F.count("*").alias("events"))
        .orderBy(F.desc("event_time"), "user_id")
        .limit(count)
    )
    latest_events = events.join(F.broadcast(recent_users), ["user_id", "event_time"])
    users = latest_events.groupBy("user_id", "events").agg(
        _latest_event_struct().alias("last")
    )
    return (
        _flatten_latest_event(users)
        .orderBy(F.desc("last_seen"), "user_id")
        .limit(count)
    )


def user_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and active day, with the number of days since the user's first active day."""
    return (
        events.groupBy("user_id", F.to_date("event_time").alias("active_day"))
        .agg(F.count("*").alias("events"))
        .withColumn(
            "first_day", F.min("active_day").over(Window.partitionBy("user_id"))
        )
        .withColumn(
            "days_since_first", F.datediff("active_day", "first_day").cast("long")
        )
        .select("user_id", "active_day", "first_day", "days_since_first", "events")
    )


def retention_curve(events: DataFrame) -> DataFrame:
    """Count the users active exactly N days after their first active day."""
    curve = (
        user_active_days(events)
        .groupBy("days_since_first")
        .agg(F.count("*").alias("users"))
    )
    return curve.orderBy("days_since_first")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return (
        events.select("user_id", week_start(F.to_date("event_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since_first"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_users", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU over trailing 1-, 7- and 30-day windows, plus stickiness (DAU / MAU).

    Each active day starts an interval that ends after the window length or at the user's next active day,
    whichever comes first. Summing these intervals avoids exploding every user-day into 30 rows for a distinct count.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = (
        events.select("user_id", F.to_date("event_time").alias("day"))
        .distinct()
        .withColumn(
            "length",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)),
        )
        .groupBy("day", "length")
        .agg(F.count("*").alias("users"))
    )
    # The unpartitioned window sees at most 30 rows per day. Extending to the next day with events fills date gaps.
    date_window = Window.orderBy("day")
    last_day = F.max("day").over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    span_days = F.greatest("length", F.datediff(F.lead("day").over(date_window), "day"))
    grouped_by_day = (
        intervals.withColumn(
            "last_age", F.least(span_days - 1, F.datediff(last_day, "day"))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), "last_age")))
        .groupBy(F.date_add("day", "age").alias("event_day"))
    )

    def count_active_users(days: int) -> Column:
        return F.sum(
            F.when(
                F.col("age") < F.least("length", F.lit(days)), F.col("users")
            ).otherwise(0)
        )

    return (
        grouped_by_day.agg(
            *[
                count_active_users(days).alias(name)
                for name, days in ACTIVE_USER_WINDOW_DAYS.items()
            ]
        )
        .withColumn("stickiness", F.try_divide("daily_users", "monthly_users"))
        .orderBy("event_day")
    )


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HLL sketch of user IDs (at most 64 KiB) per day and country."""
    return tree_aggregate(
        events.withColumn("event_day", F.to_date("event_time")),
        ["event_day", "country"],
        events=(F.count("*"), F.sum),
        users=(hll_sketch("user_id"), F.hll_union_agg),
    )


def weekly_audience(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the output of `daily_audience_sketches` into event counts and estimated users per week and country."""
    return daily_sketches.groupBy(
        week_start("event_day").alias("week_start"), "country"
    ).agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("est_users"),
    )


def channel_audience_overlap(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the `top_n` referrers by event count."""
    top_referrers = (
        events.groupBy("referrer")
        .count()
        .orderBy(F.desc("count"), "referrer")
        .limit(top_n)
    )
    referrer_events = events.join(F.broadcast(top_referrers), "referrer", "left_semi")
    sketches = tree_aggregate(
        referrer_events,
        ["referrer"],
        users=(theta_sketch("user_id"), merged_theta_sketch),
    )
    # The collected list holds at most `top_n` sketches, one per referrer, regardless of input size.
    pairs = (
        sketches.agg(
            F.sort_array(F.collect_list(F.struct("referrer", "users"))).alias("all")
        )
        .select("all", F.posexplode("all").alias("index", "a"))
        .select("a", F.explode(F.slice("all", F.col("index") + 2, top_n)).alias("b"))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", THETA_LG_NOM_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return pairs.select(
        F.col("a.referrer").alias("referrer_a"),
        F.col("b.referrer").alias("referrer_b"),
        union_size.alias("est_either"),
        F.least(intersection_size, union_size).alias("est_both"),
    )


def user_connected_components(events: DataFrame) -> DataFrame:
    """Return each user's connected component with its size and revenue. Shared sessions link users transitively."""
    session_users = materialize(
        events.groupBy("session_id", "user_id").agg(purchase_revenue().alias("revenue"))
    )
    # Linking each user to the session's minimum user ID yields the same components as linking all pairs.
    valid_session_users = session_users.filter(F.col("session_id") != "").drop(
        "revenue"
    )
    edges = with_group_totals(
        valid_session_users, "session_id", ["user_id"], smallest=(F.min, "user_id")
    )
    components = connected_components(edges, "user_id", "smallest").withColumnRenamed(
        "node", "user_id"
    )
    users = materialize(
        session_users.groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(components, "user_id", "left")
        .select("user_id", F.coalesce("root", "user_id").alias("group_id"), "revenue")
    )
    users_with_totals = with_group_totals(
        users,
        "group_id",
        ["user_id"],
        group_users=(F.sum, F.lit(1)),
        group_revenue=(F.sum, "revenue"),
    )
    return users_with_totals.select(
        "user_id", "group_id", "group_users", F.col("group_revenue").cast(schema.MONEY)
    )


def _latest_event_struct() -> Column:
    return F.max(F.struct("event_time", "event_id", "url", "device"))


def _flatten_latest_event(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        F.col("last.url").alias("last_page"),
        F.col("last.device").alias("last_device"),
        F.col("last.event_time").alias("last_seen"),
        "events",
    )
