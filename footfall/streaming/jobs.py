"""Helpers for running streaming jobs with exactly-once micro-batch writes."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.errors import TableError
from footfall.parallel import run_concurrently
from footfall.session import is_local_mode
from footfall.sources.files import Directory
from footfall.sources.table import READER_GRACE_PERIOD, BatchId, Table
from footfall.upkeep.compaction import compact

BATCHES_BETWEEN_COMPACTIONS = 100

# Late events are always accepted, so state is never evicted and needs a disk-backed store.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_job(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, BatchId], None],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `stream_df` to `write_batch`, resuming from `checkpoint`.

    With `trigger_interval`, the query polls for new rows until it is stopped. Otherwise it processes the available
    data and terminates. After a failure, Spark replays the last batch with the same `BatchId`, which tables use to
    keep writes idempotent. Batch numbers restart with a new checkpoint, so each checkpoint has its own writer ID.
    """
    spark = stream_df.sparkSession
    writer_id = get_writer_id(spark, checkpoint)
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
    )
    with _temporary_streaming_conf(spark, Directory(spark, checkpoint)):
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_number: write_batch(
                    df, BatchId(writer_id, batch_number)
                )
            )
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def get_writer_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the ID that tables use to track this job's batches, persisting it in `checkpoint` on first use."""
    return Directory(spark, checkpoint).remember(
        "writer.json", lambda: uuid.uuid4().hex
    )


def append_batch(outputs: Mapping[Table, DataFrame], batch_id: BatchId) -> None:
    """Append the batch to each table that has not committed it, and periodically compact this job's small files.

    The tables are staged concurrently but published in the given order.
    """
    pending_tables = [table for table in outputs if not table.holds(batch_id)]
    staged_folders = run_concurrently(
        [partial(table.stage, outputs[table]) for table in pending_tables]
    )
    for table, folders in zip(pending_tables, staged_folders):
        table.publish(add=folders, batches=[batch_id])
    if (batch_id.number + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
        for table in outputs:
            # If a maintenance job has concurrently replaced the same files, defer to the next compaction.
            with suppress(TableError):
                compact(table, grace=READER_GRACE_PERIOD, only=table.own_folders())


@contextmanager
def _temporary_streaming_conf(
    spark: SparkSession, checkpoint: Directory
) -> Iterator[None]:
    """Temporarily apply streaming defaults for unset session configs. A query copies them when it starts."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and the default of 200 overloads a few local cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if checkpoint.uri.startswith("file:"):
        # The default checkpoint file manager spawns several processes per rename on a mounted file system.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
