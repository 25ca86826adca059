"""Tests that Timeline matches native window functions and distributes a skewed key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall.operators.timeline import (
    MIN_SLICE_ROWS_SETTING,
    Timeline,
    lead,
    lag,
    row_number,
    running_max,
    running_sum,
    total,
)
from tests.support import assert_same_rows

ROW_COUNT = 3000
ORDER_COLUMNS = ["time", "label"]

# SQL expressions for the two sort columns, `time` and `label`.
DISTRIBUTIONS = {
    "spread out": ("pmod(hash(id), 100000)", "id"),
    "one burst": ("if(id % 10 = 0, id * 1000000, id)", "id"),
    "stuck clock": ("7", "id"),
    "copies of one row": ("if(id % 2 = 0, 7, id)", "if(id % 2 = 0, 7, id)"),
    "missing times": ("if(id % 5 = 0, NULL, -id)", "id"),
}


def make_skewed_df(spark, shape: str):
    """Build a DataFrame where half the rows share one key, 10% have a null key, and the rest span many keys."""
    time_expr, label_expr = DISTRIBUTIONS[shape]
    df = spark.range(ROW_COUNT).selectExpr(
        f"CASE WHEN id < {ROW_COUNT // 2} THEN 'large' WHEN id % 5 > 0 THEN string(id % 300) END AS key",
        f"{time_expr} AS time",
        f"string({label_expr}) AS label",
    )
    return df.selectExpr(
        "*",
        "pmod(hash(label), 9) AS amount",
        "nullif(pmod(hash(label), 4), 0) AS sparse",
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one sequence"])
@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_measures_match_native_window_functions(spark, tiny_slices, shape, keys):
    df = make_skewed_df(spark, shape)
    window = Window.partitionBy(*keys).orderBy(ORDER_COLUMNS)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cases = {
        "place": (row_number(), F.row_number().over(window)),
        "before": (lag("sparse"), F.lag("sparse").over(window)),
        "after": (lead("sparse"), F.lead("sparse").over(window)),
        "sum": (running_sum("amount"), F.sum("amount").over(cumulative_window)),
        "max": (running_max("sparse"), F.max("sparse").over(cumulative_window)),
        "all": (total("sparse"), F.sum("sparse").over(Window.partitionBy(*keys))),
    }

    assert_same_rows(
        Timeline.of(df, keys, ORDER_COLUMNS)
        .add(**{name: measure for name, (measure, _) in cases.items()})
        .rows,
        df.withColumns({name: native_expr for name, (_, native_expr) in cases.items()}),
    )


def test_shuffle_join_fallback_matches_native_window(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_skewed_df(session, "spread out")

    assert_same_rows(
        Timeline.of(df, ["amount"], ORDER_COLUMNS).add(place=row_number()).rows,
        df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("amount").orderBy(ORDER_COLUMNS)),
        ),
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_skewed_key_is_distributed_across_tasks(spark, tiny_slices, shape):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = (
            Timeline.of(make_skewed_df(spark, shape), ["key"], ORDER_COLUMNS)
            .add(place=row_number())
            .rows
        )
        by_task = (
            numbered_df.withColumn("task", F.spark_partition_id())
            .filter("key = 'large'")
            .groupBy("task")
        )
        row_fractions = [
            row.rows / (ROW_COUNT / 2)
            for row in by_task.agg(F.count_distinct("place").alias("rows")).collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert sum(row_fractions) == pytest.approx(1)
    assert max(row_fractions) < 0.4
