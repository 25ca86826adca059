"""Size checks, broadcast helpers and key salting for handling data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from footfall.errors import LimitError
from footfall.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20

_SALT_COLUMN = "_salt"
_ROW_OVERHEAD_BYTES = 32


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising `LimitError` instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LimitError(f"Expected at most {limit} {description}.")
    return rows


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its in-memory size in a join's hash table."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, DatetimeType))
    ]
    lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    ]
    return (
        df.agg(
            F.sum(sum(lengths, F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))))
        ).first()[0]
        or 0
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a cached or materialized join side if it is small enough; otherwise it is shuffled."""
    return F.broadcast(df) if is_broadcastable(df) else df


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    use_broadcast: bool,
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, without shuffling all rows of a hot key to one task.

    If `use_broadcast` is true (see `is_broadcastable`), the lookup table is broadcast. Otherwise the join key is
    salted with a hash of the `salt_by` columns, and each lookup row is replicated once per salt value of its key.
    """
    if use_broadcast:
        return df.join(F.broadcast(lookup_df), key, "left")
    salted = _with_salt(df, salt_by)
    return salted.join(
        salted.select(key, _SALT_COLUMN).distinct().join(lookup_df, key),
        [key, _SALT_COLUMN],
        "left",
    ).drop(_SALT_COLUMN)


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Sequence[str],
    **aggregations: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates to every row, without shuffling all rows of a hot key to one task.

    Each aggregation is `name=(function, value)`, where the function must be able to merge its own partial results:
    `F.sum`, `F.min` or `F.max`. Keys are salted by the `salt_by` columns, which should have high cardinality within
    a key. `df` is read twice, so materialize it first if it is expensive to compute.
    """
    salted = _with_salt(df, salt_by)
    by_salt = salted.groupBy(key, _SALT_COLUMN).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()]
    )
    by_key = by_salt.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    by_key = by_key.toDF("_its_key", "_its_salt", *aggregations)
    join_condition = F.equal_null(key, "_its_key") & (
        F.col(_SALT_COLUMN) == F.col("_its_salt")
    )
    return salted.join(by_key, join_condition).select(*df.columns, *aggregations)


def _with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN,
        F.pmod(
            F.xxhash64(*salt_by), F.lit(4 * get_shuffle_partitions(df.sparkSession))
        ),
    )
