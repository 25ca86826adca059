"""Helpers for running this package's NumPy and Arrow code in Spark tasks, on slices of a few megabytes."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.shipping import ship_package

SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def slice_by_size(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is within `max_size`."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: pa.Schema,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func`, which returns the columns of `schema`, to slices bounded by the length of the `sized_by` column."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_list(batch[sized_by].type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_func(batch[sized_by])):
                yield pa.record_batch(list(func(batch[row_slice])), schema=schema)
        release_memory()

    prepare_session(df.sparkSession)
    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def score_column(
    score_func: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a column with one score per text, computed by applying `score_func` to slices of the texts."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            score_func(texts[row_slice])
                            for row_slice in slice_by_size(pc.binary_length(texts))
                        ),
                    ]
                )
            )
        release_memory()

    prepare_session(SparkSession.active())
    return F.arrow_udf(score_batches, "double")(text)
