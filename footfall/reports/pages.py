"""Page-level reports on entries, exits, transitions and purchase probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import count_sum, is_purchase, is_view
from footfall.functions.times import seconds_between
from footfall.operators.markov import compute_success_probabilities
from footfall.operators.skew import with_group_totals
from footfall.operators.timeline import Timeline, lead
from footfall.reports.sessions import STEP_SORT_COLUMNS
from footfall.scratch import materialize

_PAGE_VIEW_SORT_COLUMNS = ("event_time", "event_id", "url")


def page_transitions(events: DataFrame) -> DataFrame:
    """Return the count, share and average duration of each page-to-page transition within sessions."""
    views = events.filter(is_view()).select("session_id", *_PAGE_VIEW_SORT_COLUMNS)
    steps = (
        Timeline.of(views, ["session_id"], _PAGE_VIEW_SORT_COLUMNS)
        .add(next=lead(F.struct("url", "event_time")))
        .rows
    )
    transitions = (
        steps.filter(F.isnotnull("next"))
        .groupBy(F.col("url").alias("from_url"), F.col("next.url").alias("to_url"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds_between("event_time", "next.event_time")).alias(
                "avg_seconds"
            ),
        )
    )
    return with_group_totals(
        materialize(transitions), "from_url", ["to_url"], leaving=(F.sum, "moves")
    ).select(
        "from_url",
        "to_url",
        "moves",
        (F.col("moves") / F.col("leaving")).alias("share"),
        "avg_seconds",
    )


def page_performance(events: DataFrame) -> DataFrame:
    """Count views, sessions, entries, exits, bounces and entries that led to a purchase for each viewed page."""
    traffic = (
        events.filter(is_view())
        .groupBy("url")
        .agg(
            F.count("*").alias("views"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    view_sort_key = F.when(is_view(), F.struct(*_PAGE_VIEW_SORT_COLUMNS))
    sessions = (
        events.filter(is_view() | is_purchase())
        .groupBy("session_id")
        .agg(
            F.array(F.min(view_sort_key)["url"], F.max(view_sort_key)["url"]).alias(
                "ends"
            ),
            F.count_if(is_view()).alias("views"),
            F.bool_or(is_purchase()).alias("purchased"),
        )
        .filter(F.col("views") > 0)
    )
    is_entry = F.col("end") == 0
    entries_and_exits = sessions.select(
        "views", "purchased", F.posexplode("ends").alias("end", "url")
    ).select(
        "url",
        is_entry.cast("long").alias("entries"),
        (~is_entry).cast("long").alias("exits"),
        (is_entry & (F.col("views") == 1)).cast("long").alias("bounces"),
        (is_entry & F.col("purchased")).cast("long").alias("converting_entries"),
    )
    counts = traffic.unionByName(entries_and_exits, allowMissingColumns=True)
    return counts.groupBy("url").agg(
        *[count_sum(name).alias(name) for name in counts.columns[1:]]
    )


def page_purchase_chance(events: DataFrame, max_steps: int = 20) -> DataFrame:
    """Estimate each page's probability of a purchase within `max_steps`, from a Markov chain of page transitions."""
    sort_cols = (*STEP_SORT_COLUMNS, "url")
    steps = events.filter(is_view() | is_purchase()).select("session_id", *sort_cols)
    outcome = F.struct(
        F.when(is_view(), F.col("url")).alias("url"), is_purchase().alias("purchased")
    )
    views = (
        Timeline.of(steps, ["session_id"], sort_cols)
        .add(next=lead(outcome))
        .rows.filter(is_view())
    )
    transitions = views.select(
        F.col("url").alias("state"),
        F.col("next.url").alias("next_state"),
        F.coalesce("next.purchased", F.lit(False)).alias("success"),
    )
    probs = compute_success_probabilities(transitions, max_steps).select(
        "state", "moves", "direct_chance", "chance"
    )
    return probs.toDF("url", "views", "direct_chance", "purchase_chance")
