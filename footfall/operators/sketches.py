"""Approximate aggregations in bounded memory, using Spark's built-in sketches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import let
from footfall.session import get_shuffle_partitions

_MAX_FAN_IN = 512

# With this many counters, the error of a frequency estimate is at most about 0.02% of the row count.
_MAX_TRACKED_VALUES = 10_000


def tree_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Column, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate in two stages; each aggregation is given as `name=(partial aggregate, merge function)`.

    A plain aggregation sends one sketch per input task to a single reducer. With a million tasks and
    sketches of half a megabyte, that reducer would take longer than the scan.
    """
    bucket = F.spark_partition_id() % min(
        get_shuffle_partitions(rows.sparkSession), _MAX_FAN_IN
    )
    return (
        rows.withColumn("_branch", bucket)
        .groupBy(*keys, "_branch")
        .agg(
            *[
                partial_agg.alias(name)
                for name, (partial_agg, _) in aggregations.items()
            ]
        )
        .groupBy(*keys)
        .agg(*[merge(name).alias(name) for name, (_, merge) in aggregations.items()])
    )


def approx_top_values(rows: DataFrame, k_by_column: Mapping[str, int]) -> DataFrame:
    """Estimate the top-k most frequent values of each string column in `k_by_column`, in a single scan.

    Returns `dimension`, `position`, `value` and `est_rows`. Ties are broken by value.

    On a long, flat tail the sketch may return fewer than k values. All other counts are then within its error bound
    of zero, so the list is padded with real values (the minimum of each of k hash buckets) at an estimate of 1.
    """

    def merge_sketches(column: str) -> Column:
        return F.call_function(
            "approx_top_k_combine", F.col(column), F.lit(_MAX_TRACKED_VALUES)
        )

    def sort_key(entry: Column) -> Column:
        return F.struct(
            (-entry["count"]).alias("minus_rows"), entry["item"].alias("value")
        )

    def extract_top_k(column: str, k: int) -> Column:
        estimates = F.call_function(
            "approx_top_k_estimate", F.col(column), F.lit(_MAX_TRACKED_VALUES)
        )
        fallback_values = F.array_compact(
            F.array(*[f"_{column}_{bucket}" for bucket in range(k)])
        )

        def pad_and_sort(estimates: Column) -> Column:
            untracked_values = F.array_except(fallback_values, estimates["item"])
            padding = F.transform(
                untracked_values,
                lambda value: F.struct(value.alias("item"), F.lit(1).alias("count")),
            )
            return F.sort_array(F.transform(F.concat(estimates, padding), sort_key))

        return F.struct(
            F.lit(column).alias("dimension"),
            F.slice(let(estimates, pad_and_sort), 1, k).alias("leaders"),
        )

    aggregations = {}
    for column, k in k_by_column.items():
        aggregations[column] = (
            F.call_function(
                "approx_top_k_accumulate", F.col(column), F.lit(_MAX_TRACKED_VALUES)
            ),
            merge_sketches,
        )
        for bucket in range(k):
            bucket_value = F.when(
                F.pmod(F.xxhash64(column), F.lit(k)) == bucket, F.col(column)
            )
            aggregations[f"_{column}_{bucket}"] = F.min(bucket_value), F.min
    return (
        tree_aggregate(rows.withColumn("_all", F.lit(True)), ["_all"], **aggregations)
        .select(
            F.inline(
                F.array([extract_top_k(column, k) for column, k in k_by_column.items()])
            )
        )
        .select("dimension", F.posexplode("leaders").alias("index", "leader"))
        .select(
            "dimension",
            (F.col("index") + 1).alias("position"),
            "leader.value",
            (-F.col("leader.minus_rows")).alias("est_rows"),
        )
    )
