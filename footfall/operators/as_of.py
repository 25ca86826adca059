"""As-of join within a single table, implemented with a running maximum instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, running_max


def as_of_join(
    df: DataFrame,
    key: str,
    time: Column,
    *,
    seeker: Column,
    candidate: Column,
    keep: Sequence[str],
    value: Column | bool = True,
) -> DataFrame:
    """Match each `seeker` row to the latest `candidate` row with the same key at or before its time.

    `seeker` and `candidate` are predicates that select the left and right sides of the join. Returns the left
    side's `key` and `keep` columns with `matched_time` and `matched_value`, which are null if there is no match.
    Ties on time are broken by the greatest `value`. A row that satisfies both predicates can match itself.
    For a forward as-of join, negate a numeric `time`.
    """
    roles = F.array_remove(
        F.array(F.when(candidate, 1).otherwise(0), F.when(seeker, 2).otherwise(0)), 0
    )
    is_left = F.col("_role") == 2
    tagged_df = (
        df.filter(seeker | candidate)
        .withColumn("_role", F.explode(roles))
        .select(
            key,
            time.alias("_time"),
            "_role",
            F.when(~is_left, value).alias("_value"),
            *[F.when(is_left, F.col(name)).alias(name) for name in keep],
        )
    )
    right_struct = F.when(
        ~is_left,
        F.struct(
            F.col("_time").alias("matched_time"), F.col("_value").alias("matched_value")
        ),
    )
    matched_df = (
        Timeline.of(tagged_df, [key], ["_time", "_role"])
        .add(_match=running_max(right_struct))
        .rows
    )
    return matched_df.filter(is_left).select(key, *keep, "_match.*")
