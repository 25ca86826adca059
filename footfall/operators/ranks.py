"""Exact ranks, quantiles and cumulative shares that scale to any number of rows.

`percentile` holds a group's values in one task's memory, and a global `rank` sorts everything in one task.
These operators first count rows per distinct value, then compute distributed cumulative counts with a `Timeline`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.timeline import Timeline, running_sum, total
from footfall.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the non-null count `n` per key and one linearly interpolated quantile column per `quantiles` entry."""
    histogram = _count_values(df.filter(F.isnotnull(value_col)), [*keys, value_col])
    ranked = (
        Timeline.of(histogram, keys, [value_col])
        .add(_through=running_sum("_rows"), n=total("_rows"))
        .rows
    )

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("_through") > position, F.col(value_col).cast("double"))
        )

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("n") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return ranked.groupBy(*keys, "n").agg(
        *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def descending_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank each distinct non-null value as 1 plus the number of rows with a greater value."""
    histogram = _count_values(df.filter(F.isnotnull(value_col)), [value_col])
    ranked = (
        Timeline.of(histogram, [], [value_col])
        .add(_through=running_sum("_rows"), _all=total("_rows"))
        .rows
    )
    return ranked.select(
        value_col, (F.col("_all") - F.col("_through") + 1).alias(rank_col)
    )


def concentration_curve(df: DataFrame, value_col: str, points: int) -> DataFrame:
    """Compute the concentration curve of a column that contains no nulls. Empty input gives an empty result.

    For each `point` from 1 to `points`, `top_rows` is `point / points` of the row count, rounded up, and `top_sum`
    is the exact sum of the `top_rows` largest values. `all_sum` is the sum of all values.
    """
    subtotal = F.col(value_col) * F.col("_rows").cast("decimal(15,0)")
    histogram = _count_values(df, [value_col]).withColumn(
        "_descending", -F.col(value_col)
    )
    ranked = Timeline.of(histogram, [], ["_descending"]).add(
        _through=running_sum("_rows"),
        _all=total("_rows"),
        _sum_through=running_sum(subtotal),
        all_sum=total(subtotal),
    )
    # A point's cutoff row has this value if its rank is in the range (`_through - _rows`, `_through`].
    first_point = F.expr(f"(_through - _rows) * {points} div _all + 1")
    last_point = F.expr(f"_through * {points} div _all")
    surplus_rows = (F.col("_through") - F.col("top_rows")).cast("decimal(15,0)")
    return (
        ranked.rows.filter(first_point <= last_point)
        .withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .withColumn("top_rows", F.expr(f"(point * _all + {points - 1}) div {points}"))
        .withColumn("top_sum", F.col("_sum_through") - F.col(value_col) * surplus_rows)
        .select(F.col("point").cast("int"), "top_rows", "top_sum", "all_sum")
    )


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("_rows")))
