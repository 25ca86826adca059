"""Counting of two-step sequence patterns in ordered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, lag


def sequence_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    first_step: Column,
    second_step: Column,
) -> DataFrame:
    """Return `sequences` per key: the number of non-overlapping matches of `first_step` followed by `second_step`.

    With no `keys`, the whole input is one sequence. The two conditions must be mutually exclusive, so that a match
    ends exactly where a `second_step` row directly follows a `first_step` row, ignoring rows that match neither.
    """
    is_relevant = F.coalesce(first_step | second_step, F.lit(False))
    # Non-matching rows are retained only so their keys appear in the result without a second scan. They go in a
    # separate window partition with null tie-breakers.
    tie_breakers = [
        F.when(is_relevant, F.col(name)).alias(name) for name in order_by[1:]
    ]
    flags = [
        is_relevant.alias("_is_relevant"),
        F.coalesce(first_step, F.lit(False)).alias("_is_first"),
    ]
    flagged_df = (df if keys else df.filter(is_relevant)).select(
        *keys, order_by[0], *tie_breakers, *flags
    )
    ordered_df = (
        Timeline.of(flagged_df, [*keys, "_is_relevant"], order_by)
        .add(_after_first=lag("_is_first"))
        .rows
    )
    return ordered_df.groupBy(*keys).agg(
        F.count_if(F.col("_after_first") & ~F.col("_is_first")).alias("sequences")
    )
