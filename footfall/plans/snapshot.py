"""Snapshot metadata not stored in the exported tables, and helpers that create temporary copies of those tables."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from footfall.scratch import create_scratch_dir
from footfall.sources.dataset import Dataset
from footfall.sources.table import Table
from footfall.sources.topic import DEFAULT_GROUP
from footfall.sources.warehouse import Warehouse

# Default values for plan parameters.
SNAPSHOT_TIME = datetime(2024, 5, 10, 18, tzinfo=timezone.utc)
ROLLUP_CREATED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)
LOADER_GROUP = DEFAULT_GROUP

SNAPSHOT_TIME_LITERAL = f"TIMESTAMP '{SNAPSHOT_TIME:%Y-%m-%d %H:%M:%S}'"


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that lasts until the Spark application ends."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def create_temp_events_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a temporary events table and load the snapshot's events into it."""
    table = create_temp_warehouse(spark).events.create()
    table.append(Dataset(spark, data_dir).events())
    return table


def create_temp_rollup_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a temporary rollup table and load the snapshot's partial aggregates into it."""
    table = create_temp_warehouse(spark).minute_rollup.create()
    table.append(Dataset(spark, data_dir).minute_partials())
    return table
