"""Gap filling for time series with missing periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import get_shuffle_partitions

_PERIODS_PER_CHUNK = 1 << 16


def fill_gaps(
    df: DataFrame,
    period_col: str,
    step: Column,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for every missing period; all other columns must be additive measures.

    The filled range runs from `first` to `last`, which default to the earliest and the latest period present.
    One wrong clock can make it centuries long, so it is cut into stretches that many tasks fill.
    """
    measures = [name for name in df.columns if name != period_col]
    bounds = df.agg(F.min(period_col).alias("_first"), F.max(period_col).alias("_last"))
    start = F.col("_first") if start is None else start
    end = F.col("_last") if end is None else end
    chunk_periods = F.sequence(
        "_start", F.least(F.col("_start") + step * (_PERIODS_PER_CHUNK - 1), end), step
    )
    zeros_df = (
        bounds.filter(start <= end)
        .withColumn(
            "_start", F.explode(F.sequence(start, end, step * _PERIODS_PER_CHUNK))
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
        .select(
            F.explode(chunk_periods).alias(period_col),
            *[F.lit(0).alias(name) for name in measures]
        )
    )
    totals = [
        F.sum(name).cast(df.schema[name].dataType).alias(name) for name in measures
    ]
    return df.unionByName(zeros_df).groupBy(period_col).agg(*totals)
