"""Reports on topic contents, consumer lag and message delivery to the events table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import schema
from footfall.functions.json import parse_json_object, json_type
from footfall.functions.measures import count_sum
from footfall.functions.times import timestamp_literal, seconds_between
from footfall.operators.skew import broadcast_if_small, collect_bounded
from footfall.operators.timeline import Timeline, running_max, running_sum
from footfall.scratch import materialize
from footfall.sources.messages import filter_valid_messages, decode_messages
from footfall.sources.topic import (
    MAX_PARTITIONS,
    get_committed_offsets,
    get_latest_commits,
    lookup_partition_offset,
)

_OFFSETS_PER_BLOCK = 1 << 16


def message_field_profile(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types of the payloads, for column mapping and schema drift detection."""
    return (
        messages.select(
            F.explode(parse_json_object("payload")).alias("field_name", "value")
        )
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(F.count("*").alias("messages"))
        .withColumn("is_column", F.col("field_name").isin(*schema.EVENT_COLUMNS))
    )


def partition_balance(messages: DataFrame) -> DataFrame:
    """Return each topic partition's message count, bytes, share of all messages and most frequent key.

    Messages are partitioned by key, so adding partitions does not fix skew caused by a single hot session.
    """
    key_stats = messages.groupBy("partition_no", "msg_key").agg(
        F.count("*").alias("messages"),
        count_sum(F.octet_length("payload")).alias("bytes"),
    )
    ranked_key = F.when(
        F.isnotnull("msg_key"),
        F.struct((-F.col("messages")).alias("minus_messages"), "msg_key"),
    )
    partition_stats = key_stats.groupBy("partition_no").agg(
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.min(ranked_key).alias("top"),
    )
    return partition_stats.select(
        "partition_no",
        "messages",
        "bytes",
        (F.col("messages") / F.sum("messages").over(Window.partitionBy())).alias(
            "share"
        ),
        F.col("top.msg_key").alias("top_key"),
        (-F.col("top.minus_messages")).alias("top_key_messages"),
    )


def consumer_lag(
    messages: DataFrame,
    commits: DataFrame,
    as_of: datetime,
    also_for: Sequence[str] = (),
) -> DataFrame:
    """Return the committed offset, unread count and age of the oldest unread message per group and partition.

    Offsets have gaps, so lag is a message count. If a group has no commit in a partition, all of it is unread.
    Messages are counted once per offset range, and each group sums the ranges from its committed offset onwards.
    Consumer groups in `also_for` are reported even if they have never committed.
    """
    latest_commits = materialize(get_latest_commits(commits))
    offset_ranges = materialize(_aggregate_offset_ranges(messages, latest_commits))
    partitions = collect_bounded(
        offset_ranges.select("partition_no").distinct(), MAX_PARTITIONS, "partitions"
    )
    positions = (
        latest_commits.select("consumer_group")
        .union(
            commits.sparkSession.range(1).select(
                F.explode(F.lit(list(also_for)).cast("array<string>"))
            )
        )
        .distinct()
        .withColumn(
            "partition_no",
            F.explode(
                F.lit([number for (number,) in partitions]).cast("array<bigint>")
            ),
        )
        .join(latest_commits, ["consumer_group", "partition_no"], "left")
        .withColumns(
            {"start": F.coalesce("next_offset", F.lit(-(2**63))), "messages": F.lit(0)}
        )
    )
    # Accumulate in descending offset order. A range has a null group, so it sorts before a position at its start.
    combined = offset_ranges.unionByName(
        positions, allowMissingColumns=True
    ).withColumn("back", F.bitwise_not("start"))
    backlog = Timeline.of(
        materialize(combined), ["partition_no"], ["back", "consumer_group"]
    ).add(unread=running_sum("messages"), age=running_max(-F.unix_micros("oldest")))
    return (
        backlog.rows.filter(F.isnotnull("consumer_group"))
        .withColumn("oldest_unread_at", F.timestamp_micros(-F.col("age")))
        .select(
            "consumer_group",
            "partition_no",
            "next_offset",
            "unread",
            "oldest_unread_at",
        )
        .withColumn(
            "seconds_behind",
            F.coalesce(
                seconds_between("oldest_unread_at", timestamp_literal(as_of)), F.lit(0)
            ),
        )
    )


def delivery_audit(
    messages: DataFrame, commits: DataFrame, events: DataFrame, group: str
) -> DataFrame:
    """Reconcile valid messages with stored rows by event ID, labelling mismatches as lost, surplus or pending.

    `group` is the consumer group that loads the table. Both sides are counted in one aggregation, so a heavily
    duplicated ID is partially aggregated before the shuffle and cannot skew a join.
    """
    is_consumed = F.col("log_offset") < lookup_partition_offset(
        get_committed_offsets(commits, group)
    )
    sent = filter_valid_messages(decode_messages(messages)).select(
        "event_id", F.lit(True), is_consumed
    )
    stored = events.select("event_id", F.lit(False), F.lit(False))
    counts = (
        sent.union(stored)
        .toDF("event_id", "is_message", "was_read")
        .groupBy("event_id")
        .agg(
            F.count_if("is_message").alias("sent"),
            F.count_if("was_read").alias("consumed"),
            F.count_if(~F.col("is_message")).alias("stored_rows"),
        )
    )
    n_stored = F.col("stored_rows")
    status = (
        F.when(n_stored < F.col("consumed"), "lost")
        .when(n_stored > F.col("sent"), "surplus")
        .otherwise("pending")
    )
    return counts.filter((F.col("sent") > 0) & (n_stored != F.col("sent"))).withColumn(
        "status", status
    )


def _aggregate_offset_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the message count and oldest append time per offset range, split at block starts and committed offsets."""

    def block_start(offset_col: str) -> Column:
        return F.col(offset_col).bitwiseAND(-_OFFSETS_PER_BLOCK).alias("block")

    splits = positions.groupBy("partition_no", block_start("next_offset")).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    preceding_split = F.array_max(
        F.filter("cuts", lambda offset: offset <= F.col("log_offset"))
    )
    return (
        messages.withColumn("block", block_start("log_offset"))
        .join(broadcast_if_small(splits), ["partition_no", "block"], "left")
        .groupBy("partition_no", F.coalesce(preceding_split, "block").alias("start"))
        .agg(F.count("*").alias("messages"), F.min("appended_at").alias("oldest"))
    )
