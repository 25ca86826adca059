"""Workload reports based on the query log. Duplicate log entries are counted once."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.measures import count_sum
from footfall.functions.times import timestamp_literal


def workload_summary(
    query_log: DataFrame, as_of: datetime, lookback: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Summarize recent queries by kind: count, average duration, and rows and bytes read."""
    return (
        query_log.filter(F.col("started_at") >= timestamp_literal(as_of - lookback))
        .distinct()
        .groupBy(F.coalesce("kind", F.lit("unknown")).alias("kind"))
        .agg(
            F.count("*").alias("queries"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            count_sum("rows_read").alias("rows_read"),
            count_sum("bytes_read").alias("bytes_read"),
        )
    )


def rollup_cost_comparison(
    query_log: DataFrame, raw_table: str, rollup_table: str
) -> DataFrame:
    """Compare average rows read and duration of SELECTs on the raw and rollup tables, with raw-to-rollup ratios."""

    def build_cost_metrics(table: str, prefix: str) -> list[Column]:
        reads_table = F.col("main_table") == table
        return [
            F.count_if(reads_table).alias(f"{prefix}_queries"),
            F.avg(F.when(reads_table, F.col("rows_read"))).alias(f"{prefix}_avg_rows"),
            F.avg(F.when(reads_table, F.col("duration_ms"))).alias(f"{prefix}_avg_ms"),
        ]

    return (
        query_log.filter(
            (F.col("kind") == "select")
            & F.col("main_table").isin(raw_table, rollup_table)
        )
        .distinct()
        .agg(
            *build_cost_metrics(raw_table, "raw"),
            *build_cost_metrics(rollup_table, "rollup"),
        )
        .withColumn("rows_ratio", F.try_divide("raw_avg_rows", "rollup_avg_rows"))
        .withColumn("time_ratio", F.try_divide("raw_avg_ms", "rollup_avg_ms"))
    )
