"""Mix data sources using weights that change over the course of training.

A source's schedule lists its weight at evenly spaced points from the start of training to the end, with linear
interpolation between them. The schedule's integral determines the source's share of the word budget. The running
integral is its cumulative demand, and a document is placed at the point where that demand reaches its middle word.

Each schedule therefore sets the sampling rate of its own source. If the weights sum to the same total at every point
and no source is capped, they are also the sources' mixing proportions in each interval of training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import SettingsError
from footfall.llm.words import split_words
from footfall.operators.skew import broadcast_if_small
from footfall.operators.timeline import Timeline, row_number, running_sum, total
from footfall.scratch import materialize


class Curriculum:
    """Plans data mixes for a corpus with `doc_id`, `source` and `text`. Word counts are computed once and reused.

    A null source is treated like any other. A null or empty text has size 0 and is never sampled. Every row counts
    as a separate document, including duplicates and rows with a null id. An empty corpus gives empty results.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs = docs
        self._lot = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
        size = F.size(split_words()).cast("long")
        self._sizes = materialize(
            docs.select(
                "doc_id", _source_key(), size.alias("size"), self._lot.alias("lot")
            )
        )
        self._sources = materialize(
            self._sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        )

    def in_rotation(self, schedules: Sequence[Sequence[float]]) -> DataFrame:
        """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
        sources_df = self._sources.select(
            F.isnull("key.source").cast("int").alias("is_null"), "key.source"
        )
        numbered_df = (
            Timeline.of(sources_df, [], ["is_null", "source"])
            .add(place=row_number())
            .rows
        )
        schedule_array = F.array(
            *[
                F.array(*[F.lit(float(weight)) for weight in weights])
                for weights in schedules
            ]
        )
        return numbered_df.select(
            "source",
            schedule_array[(F.col("place") - 1) % len(schedules)].alias("schedule"),
        )

    def plan(
        self, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 1
    ) -> DataFrame:
        """Compute when, and how often, each document appears in training.

        `schedules` has one row per `source` with its `schedule`: two or more non-negative weights. Unlisted sources
        are not sampled. A total of `budget` times the corpus word count is allocated to the sources by weight; each
        is capped at `max_epochs` times its own size, and the excess is redistributed to the others.

        Returns one row per document: `doc_id`, `source`, `size` in words, its source's `source_size` and `target`,
        `taken` (words sampled), its `positions` in training from 0 to 1, and `lot` (its pseudorandom sort key).
        Documents are never split, so a source deviates from its target by at most half a document.
        """
        targets_df = broadcast_if_small(self._targets(schedules, budget, max_epochs))
        shuffled_df = (
            Timeline.of(self._sizes, ["key"], ["lot", "doc_id"])
            .add(through=running_sum("size"))
            .rows
        )
        midpoints = F.transform(
            F.sequence(F.lit(0), F.lit(max_epochs - 1)),
            lambda epoch: epoch * F.col("source_size")
            + F.col("through")
            - F.col("size") / 2,
        )
        within_target = F.filter(
            midpoints, lambda mid: (mid < F.col("target")) & (F.col("size") > 0)
        )
        positions = F.transform(
            within_target,
            lambda mid: _invert_integral(mid / F.col("target") * F.col("weight")),
        )
        sampled_words = (F.size("positions") * F.col("size")).alias("taken")
        plan_df = shuffled_df.join(targets_df, "key").withColumn("positions", positions)
        return plan_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "key.source",
            "positions",
            "lot",
        )

    def arrange(self, plan: DataFrame) -> DataFrame:
        """Return the corpus rows in training order, one per planned position, using a range-partitioned sort."""
        row = F.struct("*").alias("row")
        keyed_df = self._docs.select(
            F.struct("doc_id", self._lot.alias("lot")).alias("document"), row
        )
        order_df = plan.select(
            F.struct("doc_id", "lot").alias("document"),
            F.explode("positions").alias("position"),
        )
        joined_df = keyed_df.dropDuplicates(["document"]).join(order_df, "document")
        return joined_df.orderBy("position", "document").select("row.*")

    def _targets(
        self, schedules: DataFrame, budget: float, max_epochs: int
    ) -> DataFrame:
        """Allocate word targets by water-filling: equal words per unit of weight, up to each source's cap."""
        if budget < 0 or max_epochs < 1:
            raise SettingsError(
                "A mix needs a budget of 0 or more and at least one epoch."
            )
        cap = F.col("source_size") * max_epochs
        weighted_df = materialize(
            self._sources.join(
                schedules.select(_source_key(), _validated_schedule()), "key", "left"
            )
            .withColumn("demand", _cumulative_integral(F.col("schedule")))
            .withColumn("weight", F.coalesce(F.element_at("demand", -1), F.lit(0.0)))
        )
        word_budget = budget * (self._sources.agg(F.sum("source_size")).first()[0] or 0)

        # Sources saturate in ascending order of cap / weight. Assuming that only the preceding sources are saturated
        # gives each source a lower bound on the true level, and the bound is exact for the first unsaturated source.
        active_df = weighted_df.filter("weight > 0").withColumn(
            "room", cap / F.col("weight")
        )
        sums = {
            "caps": running_sum(cap),
            "weights": running_sum("weight"),
            "all_weights": total("weight"),
        }
        remaining_weight = F.greatest(
            F.col("all_weights") - F.col("weights"), F.lit(0.0)
        ) + F.col("weight")
        lower_bound = (word_budget - (F.col("caps") - cap)) / remaining_weight
        level = (
            Timeline.of(active_df, [], ["room", "key"])
            .add(**sums)
            .rows.agg(F.max(lower_bound))
            .first()[0]
            or 0.0
        )
        return weighted_df.withColumn("target", F.least(cap, level * F.col("weight")))


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join and partition key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _validated_schedule() -> Column:
    schedule = F.col("schedule").cast("array<double>")
    is_valid = (F.size(schedule) > 1) & F.forall(schedule, lambda weight: weight >= 0)
    validation_error = F.raise_error(
        "A schedule needs two or more weights, none of them negative."
    )
    return F.when(is_valid, schedule).otherwise(validation_error).alias("schedule")


def _cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative area under the schedule at each of its points, using the trapezoidal rule."""
    num_intervals = F.size(schedule) - 1

    def append_area(acc: Column, end: Column) -> Column:
        return F.array_append(
            acc,
            F.element_at(acc, -1)
            + (schedule[end - 1] + schedule[end]) / (2 * num_intervals),
        )

    return F.aggregate(
        F.sequence(F.lit(1), num_intervals), F.array(F.lit(0.0)), append_area
    )


def _invert_integral(area: Column) -> Column:
    """Invert the cumulative integral: find the interval that contains `area`, then solve its quadratic."""
    num_intervals = F.size("schedule") - 1
    interval = (
        F.size(F.filter("demand", lambda cumulative_area: cumulative_area < area)) - 1
    )
    w_start = F.get("schedule", interval)
    w_end = F.get("schedule", interval + 1)
    remaining_area = (area - F.get("demand", interval)) * num_intervals
    w_interpolated = F.sqrt(
        F.greatest(
            w_start * w_start + 2 * (w_end - w_start) * remaining_area, F.lit(0.0)
        )
    )
    return (interval + 2 * remaining_area / (w_start + w_interpolated)) / num_intervals
