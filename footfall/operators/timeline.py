"""Skew-resistant ordered window functions that distribute a skewed key across tasks.

A standard window sends all rows of a key to one task, and one session can account for a third of a table.
`Timeline` samples the input to detect keys that exceed a task's share of the rows and splits each of them into
contiguous slices. The window is then partitioned by key and slice. State needed from other slices, such as
the number of preceding rows, comes from a one-row aggregate of each slice. These aggregates are computed from the
shuffle output, so the input is read once for sampling and once for its only shuffle.

Sampling only affects partitioning. Results are identical to those of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.skew import collect_bounded
from footfall.scratch import cached, materialize
from footfall.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.footfall.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 5_000

_MAX_SLICES = 50_000
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three steps so that it can be evaluated across slices."""

    summarize: Callable[[Column], Column]
    """Build the per-slice aggregate, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into a slice, given that aggregate and a window over the key's slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute the result, given the carried value (null for unsliced keys) and a window over the slice's rows."""


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the key."""
    return SlicedWindowFunction(
        lambda sort_key: F.count("*"),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.row_number().over(window).cast("long")
        + F.coalesce(carry, F.lit(0)),
    )


def lag(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return SlicedWindowFunction(
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: F.when(
            F.lag(F.lit(True)).over(window), F.lag(value).over(window)
        ).otherwise(carry),
    )


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return SlicedWindowFunction(
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.when(
            F.lead(F.lit(True)).over(window), F.lead(value).over(window)
        ).otherwise(carry),
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum up to and including the current row. `value` must not be null."""
    return SlicedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.sum(value).over(_cumulative_frame(window))
        + F.coalesce(carry, F.lit(0)),
    )


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: F.greatest(
            F.max(value).over(_cumulative_frame(window)), carry
        ),
    )


def total(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over all rows of the key."""
    return SlicedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(window))
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame partitioned by key for evaluating window functions in ascending order.

    >>> Timeline.of(events, ["session_id"], ["event_time", "event_id"]).add(step=row_number()).rows
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_large: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Partition `df` by `keys` and order it by `order_by`. With no `keys`, the ordering is global.

        The first `order_by` column must be a timestamp or numeric. `df` is sampled eagerly and read again by the
        result, so materialize it first if it is expensive to compute. Rows that tie on `order_by` must have the
        same window function inputs. Null keys are treated like any other key, but are never sliced.
        """
        sort_value = F.coalesce(F.col(order_by[0]).cast("double"), F.lit(-math.inf))
        key_hash = F.xxhash64(F.lit(0), *keys)
        boundaries = _find_slice_boundaries(
            df.dropna(subset=keys) if keys else df, key_hash, sort_value
        )
        if not boundaries:
            return cls(df, keys, order_by)

        skewed_key_hashes, split_points = map(set, zip(*boundaries))
        is_skewed = key_hash.isin(skewed_key_hashes)
        if len(set(boundaries)) == len(boundaries):
            sliced_df = _slice_by_boundaries(df, is_skewed, sort_value, split_points)
        else:
            sliced_df = _slice_by_range_partitioning(
                df, is_skewed, [*keys, *order_by], len(boundaries) + 1
            )
        # Fix the partition count: AQE uses compressed sizes and would coalesce slices of duplicate rows again.
        shuffled_df = sliced_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, _SLICE_COLUMN
        )
        return cls(
            _with_optimizer_barrier(shuffled_df, but=[*keys, _SLICE_COLUMN]),
            keys,
            order_by,
            is_skewed,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def add(self, **functions: SlicedWindowFunction) -> Timeline:
        """Add one column per window function. Later calls can reference these columns and reuse the same shuffle."""
        if self._is_large is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            columns = {
                name: func.finish(F.lit(None), window)
                for name, func in functions.items()
            }
            return replace(self, _rows=self._rows.withColumns(columns))

        slice_key = [*self._keys, _SLICE_COLUMN]
        carry_functions = {f"_carried_{name}": func for name, func in functions.items()}
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carry_df = (
            _with_optimizer_barrier(self._rows)
            .filter(self._is_large)
            .groupBy(slice_key)
            .agg(
                *[
                    func.summarize(F.struct(*self._order)).alias(name)
                    for name, func in carry_functions.items()
                ]
            )
            .withColumns(
                {
                    name: func.carry(F.col(name), slice_window)
                    for name, func in carry_functions.items()
                }
            )
        )
        window = Window.partitionBy(slice_key).orderBy(*self._order)
        columns = {
            name: func.finish(F.col(f"_carried_{name}"), window)
            for name, func in functions.items()
        }
        # Spark broadcasts the summaries if small enough. Either way, the rows are already partitioned by the join key.
        joined_df = self._rows.join(carry_df, slice_key, "left")
        return replace(
            self,
            _rows=joined_df.withColumns(columns).select(
                *self._rows.columns, *functions
            ),
        )


def _with_optimizer_barrier(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Pass all columns except `but` through a no-op generator to block filter pushdown and column pruning.

    Spark reuses a shuffle only if its plan is identical for all consumers.
    """
    generated = F.inline(
        F.array(F.struct(*[name for name in df.columns if name not in but]))
    )
    return df.select(*but, generated).select(df.columns)


def _find_slice_boundaries(
    df: DataFrame, key_hash: Column, sort_value: Column
) -> list[Row]:
    """Return the (key hash, sort value) boundaries that split each skewed key into roughly equal slices."""
    spark = df.sparkSession
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
    points_df = df.select(key_hash.alias("key"), sort_value.alias("point"))
    # Sample once at the rate needed for the smallest slices, then downsample based on the size of that sample.
    with cached(points_df.sample(stride / min_slice_rows, seed=0)) as sample_df:
        if (sample_size := sample_df.count()) < stride:
            return []
        boundaries_df = (
            sample_df.sample(min(1.0, stride * num_slices / sample_size), seed=1 << 32)
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("key").orderBy("point"))
            )
            .filter(F.col("place") % stride == 0)
        )
        return collect_bounded(boundaries_df.drop("place"), 2 * _MAX_SLICES, "slices")


def _slice_by_boundaries(
    df: DataFrame, is_skewed: Column, sort_value: Column, split_points: set[float]
) -> DataFrame:
    """Assign slice ids to the rows of skewed keys by bucketizing on `split_points`, without a shuffle."""
    splits = sorted({-math.inf, 0.0, *split_points, math.inf})
    with_point_df = df.withColumn(
        "_point", F.when(is_skewed, sort_value).otherwise(-math.inf)
    )
    sliced_df = Bucketizer(
        splits=splits, inputCol="_point", outputCol=_SLICE_COLUMN
    ).transform(with_point_df)
    return sliced_df.select(*df.columns, F.col(_SLICE_COLUMN).cast("int"))


def _slice_by_range_partitioning(
    df: DataFrame, is_skewed: Column, order: Sequence[str], num_slices: int
) -> DataFrame:
    """Assign slice ids by range partitioning on the full sort order, with a unique row id as the tiebreaker.

    This is the more expensive fallback for when one sort value spans whole slices, as with a stuck clock or many
    duplicate rows. Both the row ids and the ranges could change on recomputation, so each is checkpointed.
    """
    indexed_df = materialize(
        df.filter(is_skewed).withColumn("_serial", F.monotonically_increasing_id())
    )
    sliced_df = indexed_df.repartitionByRange(num_slices, *order, "_serial").select(
        *df.columns, F.spark_partition_id()
    )
    return (
        df.filter(~is_skewed)
        .withColumn(_SLICE_COLUMN, F.lit(0))
        .union(materialize(sliced_df))
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
