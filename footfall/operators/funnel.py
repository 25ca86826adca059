"""Ordered funnels within a time window, without self-joins or per-key arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, running_max


def window_funnel(
    df: DataFrame,
    key: str,
    time_col: str,
    steps: Sequence[Column],
    windows: Mapping[str, int],
) -> DataFrame:
    """Return the deepest funnel step that each key reaches in order, from 0 to `len(steps)`.

    `windows` maps each output column to the maximum seconds (inclusive) from a sequence's first step to its last.
    Timestamps are truncated to seconds, and steps in the same second count as ordered. Any row that matches the
    first step can start a sequence, and intervening rows are ignored. All windows share one shuffle.
    """
    durations = min_step_durations(df, key, time_col, steps)

    def count_steps_reached(window_seconds: int) -> Column:
        return sum(
            F.when(F.col(name) <= window_seconds, 1).otherwise(0)
            for name in durations.columns[1:]
        )

    return durations.select(
        key,
        *[
            count_steps_reached(seconds).alias(name)
            for name, seconds in windows.items()
        ],
    )


def min_step_durations(
    df: DataFrame, key: str, time_col: str, steps: Sequence[Column]
) -> DataFrame:
    """Return `span_1`, `span_2`, ... per key: the minimum seconds to reach each step, or null if it is not reached.

    Of all sequences that reach a row, the one that started last is the shortest, at this and every later step.
    Each step therefore needs only a running maximum of the start times propagated from the previous step.
    """
    step = F.col("_step")
    epoch_seconds = F.col("_second")
    matched_steps = F.array(
        [
            F.when(condition, step_num).otherwise(0)
            for step_num, condition in enumerate(steps, start=1)
        ]
    )
    step_events = df.select(
        key,
        F.unix_seconds(time_col).alias("_second"),
        F.explode_outer(F.array_remove(matched_steps, 0)).alias("_step"),
    )

    timeline = Timeline.of(step_events, [key], ["_second", "_step"])
    sequence_start = F.when(step == 1, epoch_seconds)
    durations = [F.min(epoch_seconds - sequence_start).alias("span_1")]
    for step_num in range(2, len(steps) + 1):
        timeline = timeline.add(**{f"_start_{step_num}": running_max(sequence_start)})
        sequence_start = F.when(step == step_num, F.col(f"_start_{step_num}"))
        durations.append(
            F.min(epoch_seconds - sequence_start).alias(f"span_{step_num}")
        )
    return timeline.rows.groupBy(key).agg(*durations)
