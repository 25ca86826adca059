"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import SettingsError
from footfall.session import is_local_mode
from footfall.sources.files import Directory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return (
        Directory(spark, _get_checkpoint_dir(spark))
        .new_folder(f"{prefix}-")
        .remove_at_exit()
        .path
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _create_local_temp_dir(spark)
        )
    return sc.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise SettingsError(
            f"On a cluster, set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return (
        Directory(spark, f"file:{tempfile.gettempdir()}")
        .new_folder("footfall-")
        .remove_at_exit()
        .path
    )
