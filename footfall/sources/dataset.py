"""Read the input tables for the built-in plans from a single directory."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schema
from footfall.errors import TableError
from footfall.scratch import create_scratch_dir
from footfall.session import configure
from footfall.sources.files import Directory
from footfall.sources.topic import FolderTopic, topic_from_settings
from footfall.sources.warehouse import Warehouse

EVENTS = "web_events"
MESSAGES = "topic_messages"
COMMITS = "consumer_commits"
MINUTE_PARTIALS = "minute_partials"
QUERY_LOG = "query_log"
CORRECTIONS = "message_corrections"

# Target number of micro-batches when replaying an export. More are used if a batch would exceed _MAX_FILES_PER_CORE.
REPLAY_BATCHES = 3

_MAX_FILES_PER_CORE = 4
_MIN_ROWS_PER_REPLAY_FILE = 10_000


class _ReplaySource(NamedTuple):
    path: str
    files_per_batch: int


class Dataset:
    """A directory of tables exported as `<name>.parquet`, each a single file or a directory of files.

    The directory can also be a warehouse. Where no export exists, events, minute totals and commits are read from
    the warehouse tables, and messages from the loader's topic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self._folder = Directory(spark, path)
        self._warehouse = Warehouse(spark, path)

    def has(self, name: str) -> bool:
        warehouse = self._warehouse
        tables = {
            EVENTS: warehouse.events,
            MINUTE_PARTIALS: warehouse.minute_rollup,
            COMMITS: warehouse.load_ledger,
        }
        return self._is_exported(name) or (name in tables and tables[name].exists())

    def events(self) -> DataFrame:
        return (
            self.inserted_events()
            if self._is_exported(EVENTS)
            else self._warehouse.events.read()
        )

    def inserted_events(self) -> DataFrame:
        """Return the events, including the `inserted_at` column."""
        if self._is_exported(EVENTS):
            return self._read(EVENTS, schema.INSERTED_EVENT_SCHEMA)
        return self._warehouse.events.read(stamped=True)

    def minute_partials(self) -> DataFrame:
        """Return the minute rollup's partial aggregates, conforming to `schema.MINUTE_TOTAL_SCHEMA`."""
        if self._is_exported(MINUTE_PARTIALS):
            return self._read(
                MINUTE_PARTIALS, schema.EXPORTED_MINUTE_TOTAL_SCHEMA
            ).toDF(*schema.MINUTE_TOTAL_SCHEMA.names)
        return self._warehouse.minute_rollup.read().select(
            schema.MINUTE_TOTAL_SCHEMA.names
        )

    def messages(self) -> DataFrame:
        if not self._is_loaded_instead(MESSAGES):
            return self._read(MESSAGES, schema.MESSAGE_SCHEMA)
        # Broker credentials are never persisted, so they must come from the settings.
        topic_dir = self._warehouse.job_status().topic_folder
        return (FolderTopic(topic_dir) if topic_dir else topic_from_settings()).read(
            self.spark
        )

    def commits(self) -> DataFrame:
        if self._is_loaded_instead(COMMITS):
            return self._warehouse.commits()
        return self._read(COMMITS, schema.CONSUMER_COMMIT_SCHEMA)

    def corrections(self) -> DataFrame:
        return self._read(CORRECTIONS, schema.MESSAGE_CORRECTION_SCHEMA)

    def query_log(self) -> DataFrame:
        return self._read(QUERY_LOG, schema.QUERY_LOG_SCHEMA)

    def topic(self, batches: int = REPLAY_BATCHES) -> FolderTopic:
        """Return a topic that replays the exported messages in several micro-batches."""
        return FolderTopic(
            *self._feed(
                MESSAGES, self.messages(), ["appended_at", "log_offset"], batches
            )
        )

    def event_stream(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Return a stream that replays the exported events as inserts in several micro-batches."""
        source = self._feed(
            EVENTS, self.inserted_events(), ["inserted_at", "event_id"], batches
        )
        reader = self.spark.readStream.schema(schema.EVENT_SCHEMA).option(
            "maxFilesPerTrigger", source.files_per_batch
        )
        return reader.parquet(source.path)

    def _feed(
        self, name: str, df: DataFrame, arrival_order: list[str], batches: int
    ) -> _ReplaySource:
        """Prepare a file source for streaming replay.

        File streams consume whole files, so an export with too few is first repartitioned into a copy, oldest first.
        """
        file_count = len(df.inputFiles())
        cores = self.spark.sparkContext.defaultParallelism
        if file_count >= batches and self._is_exported(name):
            return _ReplaySource(
                self._export_path(name),
                min(math.ceil(file_count / batches), _MAX_FILES_PER_CORE * cores),
            )
        target_files_per_batch = math.ceil(
            df.count() / (batches * _MIN_ROWS_PER_REPLAY_FILE)
        )
        files_per_batch = max(1, min(target_files_per_batch, cores))
        replay_dir = Directory(
            self.spark, create_scratch_dir(self.spark, "replay")
        ).new_folder(f"{name}-")
        df.repartitionByRange(batches * files_per_batch, *arrival_order).write.parquet(
            replay_dir.path, mode="append"
        )
        for position, file_name in enumerate(replay_dir.names(), start=1):
            replay_dir.set_modified(file_name, epoch_millis=1000 * position)
        return _ReplaySource(replay_dir.path, files_per_batch)

    def _is_loaded_instead(self, name: str) -> bool:
        return not self._is_exported(name) and self._warehouse.load_ledger.exists()

    def _is_exported(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet")

    def _export_path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        if not self._is_exported(name):
            raise TableError(f"There is no export at {self._export_path(name)}.")
        return self.spark.read.schema(table_schema).parquet(self._export_path(name))
