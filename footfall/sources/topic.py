"""Topics backed by a Kafka-compatible broker or by a folder of Parquet files.

Both are read as a stream with `schema.MESSAGE_SCHEMA` and written from `msg_key` and `payload` columns.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from footfall import schema
from footfall.errors import SettingsError
from footfall.operators.skew import collect_bounded
from footfall.session import configure
from footfall.sources.files import Directory

BEGINNING = "beginning"
LATEST = "latest"

DEFAULT_GROUP = "table_loader"

# Where a new consumer starts: earliest, latest, or an offset per partition (earliest for omitted partitions).
StartingOffsets = Literal["beginning", "latest"] | Mapping[int, int]

MAX_PARTITIONS = 100_000

_LOGIN_MODULES = {
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
}

# Compress batches, linger briefly to fill them, and require acks from all in-sync replicas.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "lz4",
    "kafka.acks": "all",
    "kafka.linger.ms": "50",
}

_KAFKA_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class BrokerTopic:
    """A broker topic accessed over TLS with SASL authentication. Requires Spark's Kafka connector on the classpath."""

    brokers: str
    name: str
    username: str
    password: str = field(repr=False)
    mechanism: str = "SCRAM-SHA-256"
    group: str = DEFAULT_GROUP
    messages_per_batch: int = 1_000_000
    partitions: int | None = None

    def __post_init__(self):
        missing = [
            name
            for name in ("brokers", "name", "username", "password")
            if not getattr(self, name)
        ]
        if missing:
            raise SettingsError(
                f"The broker topic lacks these settings: {', '.join(missing)}."
            )
        if self.mechanism not in _LOGIN_MODULES:
            raise SettingsError(
                f"The login mechanism must be one of {', '.join(_LOGIN_MODULES)}."
            )

    def describe(self) -> str:
        return f"topic {self.name} at {self.brokers}, {self.mechanism} login over TLS"

    def without_secrets(self, text: str) -> str:
        return text.replace(_quote_jaas_value(self.password), "***").replace(
            self.password, "***"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages that the broker still retains."""
        reader = (
            configure(spark)
            .read.format("kafka")
            .options(**self._connection_options(), subscribe=self.name)
        )
        return from_kafka_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def reader_options(self, start: StartingOffsets = BEGINNING) -> dict[str, str]:
        return {
            **self._connection_options(),
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            "startingOffsets": self._starting_offsets(start),
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def writer_options(self) -> dict[str, str]:
        return {**self._connection_options(), **_PRODUCER_OPTIONS, "topic": self.name}

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = BEGINNING
    ) -> DataFrame:
        """Stream messages from `start`. The connector itself persists the starting offsets in `checkpoint`."""
        reader = (
            configure(spark)
            .readStream.format("kafka")
            .options(**self.reader_options(start))
        )
        # minPartitions splits the offset range of a hot partition across several tasks.
        return from_kafka_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def send(self, messages_df: DataFrame) -> int:
        """Write the messages to the topic and return the message count."""
        observed_df, observation = _observe_row_count(
            messages_df.select(
                F.col("msg_key").alias("key"), F.col("payload").alias("value")
            )
        )
        observed_df.write.format("kafka").options(**self.writer_options()).save()
        return observation.get["messages"]

    def _connection_options(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULES[self.mechanism]} required {credentials};",
        }

    def _starting_offsets(self, start: StartingOffsets) -> str:
        if isinstance(start, str):
            return {BEGINNING: "earliest", LATEST: "latest"}[start]
        if self.partitions is None:
            raise SettingsError(
                "Starting a broker topic at saved offsets needs its number of partitions."
            )
        offsets = {
            partition: start.get(partition, _KAFKA_EARLIEST_OFFSET)
            for partition in range(self.partitions)
        }
        return json.dumps({self.name: offsets})


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in a folder. New messages arrive as new files."""

    path: str
    files_per_batch: int = 64
    group: str = DEFAULT_GROUP

    def describe(self) -> str:
        return f"folder {self.path}, no login"

    def without_secrets(self, text: str) -> str:
        return text

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages written so far."""
        paths = [self.path] if Directory(spark, self.path).has("") else []
        return configure(spark).read.schema(schema.MESSAGE_SCHEMA).parquet(*paths)

    def read_stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = BEGINNING
    ) -> DataFrame:
        """Stream messages from `start`. The first run persists that position in `checkpoint`, and restarts reuse it."""
        start_position = Directory(spark, checkpoint).remember(
            "start.json", lambda: self._resolve(spark, start)
        )
        reader = configure(spark).readStream.schema(schema.MESSAGE_SCHEMA)
        messages_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )
        if not start_position["offsets"]:
            return messages_df
        is_new = F.coalesce(
            F.col("log_offset") >= lookup_partition_offset(start_position["offsets"]),
            F.lit(True),
        )
        # Files can arrive out of offset order, so also keep messages appended after the end offsets were captured.
        return messages_df.filter(
            is_new | (F.unix_micros("appended_at") > start_position.get("end_micros"))
        )

    def send(self, messages_df: DataFrame, num_partitions: int = 6) -> int:
        """Append the messages, hash-partitioned by key, and return the message count. Offsets are not contiguous."""
        (end_offset,) = (
            self.read(messages_df.sparkSession).agg(F.max("log_offset") + 1).first()
        )
        log_df = messages_df.select(
            F.pmod(F.xxhash64("msg_key"), F.lit(num_partitions)).alias("partition_no"),
            (F.monotonically_increasing_id() + (end_offset or 0)).alias("log_offset"),
            F.current_timestamp().alias("appended_at"),
            "msg_key",
            "payload",
        )
        observed_df, observation = _observe_row_count(log_df)
        observed_df.write.parquet(self.path, mode="append")
        return observation.get["messages"]

    def _resolve(self, spark: SparkSession, start: StartingOffsets) -> dict:
        if start != LATEST:
            return {"offsets": {} if start == BEGINNING else dict(start)}
        max_exprs = (
            F.max("log_offset").alias("offset"),
            F.unix_micros(F.max("appended_at")).alias("micros"),
        )
        end_positions = collect_bounded(
            self.read(spark).groupBy("partition_no").agg(*max_exprs),
            MAX_PARTITIONS,
            "partitions",
        )
        return {
            "offsets": {row.partition_no: row.offset + 1 for row in end_positions},
            "end_micros": max((row.micros for row in end_positions), default=None),
        }


Topic = BrokerTopic | FolderTopic


def topic_from_settings(settings: Mapping[str, str] = os.environ) -> Topic:
    """Build a topic from the `FOOTFALL_*` settings listed in the README."""

    def parse_optional_settings(**specs: tuple[str, type]) -> dict:
        return {
            param: convert(settings[key])
            for param, (key, convert) in specs.items()
            if settings.get(key)
        }

    if settings.get("FOOTFALL_TOPIC_FOLDER"):
        options = parse_optional_settings(
            files_per_batch=("FOOTFALL_BATCH_FILES", int), group=("FOOTFALL_GROUP", str)
        )
        return FolderTopic(settings["FOOTFALL_TOPIC_FOLDER"], **options)
    return BrokerTopic(
        brokers=settings.get("FOOTFALL_BROKERS", ""),
        name=settings.get("FOOTFALL_TOPIC", ""),
        username=settings.get("FOOTFALL_USERNAME", ""),
        password=settings.get("FOOTFALL_PASSWORD", ""),
        **parse_optional_settings(
            mechanism=("FOOTFALL_SASL_MECHANISM", str),
            group=("FOOTFALL_GROUP", str),
            messages_per_batch=("FOOTFALL_BATCH_MESSAGES", int),
            partitions=("FOOTFALL_PARTITIONS", int),
        ),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert the Kafka connector's records to `schema.MESSAGE_SCHEMA`."""
    return records_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the latest committed `next_offset` per group and partition. After a rewind, it is not the highest."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits_df.groupBy("consumer_group", "partition_no").agg(
        latest_offset.alias("next_offset")
    )


def get_committed_offsets(commits_df: DataFrame, group: str) -> dict[int, int]:
    """Return a consumer group's committed offsets by partition, omitting partitions with no commit."""
    offsets_df = get_latest_commits(commits_df.filter(F.col("consumer_group") == group))
    return {
        row.partition_no: row.next_offset
        for row in collect_bounded(offsets_df, MAX_PARTITIONS, "partitions")
    }


def lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    """Look up each row's `partition_no` in `offsets`, returning null if it is missing."""
    return F.try_element_at(build_offsets_map(offsets), "partition_no")


def build_offsets_map(offsets: Mapping[int, int]) -> Column:
    entries = ", ".join(
        f"{int(partition)}L, {int(offset)}L" for partition, offset in offsets.items()
    )
    return F.expr(f"map({entries})").cast("map<bigint,bigint>")


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("messages")), observation


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
