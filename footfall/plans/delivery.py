"""Plans that inspect the topic's messages and audit their delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import ReconciliationError
from footfall.plans.snapshot import (
    LOADER_GROUP,
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_warehouse,
)
from footfall.reports import delivery
from footfall.schema import EVENT_COLUMNS
from footfall.scratch import create_scratch_dir
from footfall.sources.dataset import Dataset
from footfall.sources.messages import (
    decode_messages,
    encode_events,
    filter_invalid_messages,
    decode_valid_events,
)
from footfall.sources.topic import FolderTopic
from footfall.sources.warehouse import QUARANTINE_SPEC

MESSAGE_FIELDS_SQL = """
objects AS (
    SELECT partition_no, log_offset, payload FROM topic_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), fields AS (
    SELECT partition_no, log_offset, key, value ->> '$' AS text,
           CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
    FROM objects, json_each(payload)
    QUALIFY id = max(id) OVER (PARTITION BY partition_no, log_offset, key)
)
"""

# All messages with their decoded event columns and rejection reason (null if valid).
DECODED_MESSAGES_SQL = f"""
WITH {MESSAGE_FIELDS_SQL}, maps AS (
    SELECT partition_no, log_offset, coalesce(list(key) FILTER (kind <> 'null'), []) AS given,
           map_from_entries(list((key, text)) FILTER (kind = 'string')) AS texts,
           map_from_entries(list((key, text)) FILTER (kind = 'number')) AS numbers
    FROM objects LEFT JOIN fields USING (partition_no, log_offset) GROUP BY partition_no, log_offset
), typed AS (
    SELECT partition_no, log_offset, given,
           if(TRY_CAST(texts['event_id'] AS UUID)::VARCHAR = lower(texts['event_id']), lower(texts['event_id']), NULL)
               AS event_id,
           if(strftime(TRY_CAST(texts['event_time'] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = texts['event_time'],
              TRY_CAST(texts['event_time'] AS TIMESTAMPTZ), NULL) AS event_time,
           texts['event_type'] AS event_type,
           if(regexp_full_match(numbers['user_id'], '[0-9]+'), TRY_CAST(numbers['user_id'] AS BIGINT), NULL) AS user_id,
           if(TRY_CAST(texts['session_id'] AS UUID)::VARCHAR = lower(texts['session_id']),
              lower(texts['session_id']), NULL) AS session_id,
           texts['url'] AS url, if('referrer' IN given, texts['referrer'], '') AS referrer,
           texts['device'] AS device, texts['browser'] AS browser, texts['country'] AS country,
           TRY_CAST(if('price' IN given, numbers['price'], '0') AS DECIMAL(10, 2)) AS price
    FROM maps
)
SELECT * EXCLUDE (given),
       CASE WHEN given IS NULL THEN 'malformed'
            WHEN NOT list_has_all(given || ['referrer', 'price'], {list(EVENT_COLUMNS)}) THEN 'missing_field'
            WHEN {" IS NULL OR ".join(EVENT_COLUMNS)} IS NULL THEN 'bad_value' END AS reason
FROM topic_messages LEFT JOIN typed USING (partition_no, log_offset)
"""

VALID_MESSAGES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL"

_POSITIONS = """
SELECT consumer_group, partition_no, next_offset FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY consumer_group, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
"""

LOADER_POSITIONS_SQL = f"SELECT partition_no, next_offset FROM ({_POSITIONS}) WHERE consumer_group = '{LOADER_GROUP}'"


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid messages into events without storing them."""
    return decode_valid_events(Dataset(spark, data_dir).messages())


DECODE_EVENTS_SQL = f"SELECT {', '.join(EVENT_COLUMNS)} FROM ({VALID_MESSAGES_SQL})"


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages and quarantine the invalid ones with their partition, offset and rejection reason."""
    invalid_df = filter_invalid_messages(
        decode_messages(Dataset(spark, data_dir).messages())
    )
    return create_temp_warehouse(spark).save("quarantine", invalid_df, QUARANTINE_SPEC)


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT partition_no, log_offset, reason, payload FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON field names and value types in the topic's messages."""
    return delivery.message_field_profile(Dataset(spark, data_dir).messages())


MESSAGE_FIELD_PROFILE_SQL = f"""
WITH {MESSAGE_FIELDS_SQL}
SELECT key AS field_name, kind AS json_type, count(*) AS messages, key IN {EVENT_COLUMNS} AS is_column
FROM fields GROUP BY key, kind
"""


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to a temporary topic as JSON messages keyed by session, and read them back."""
    topic = FolderTopic(f"{create_scratch_dir(spark, 'topic')}/log")
    sent_count = topic.send(encode_events(Dataset(spark, data_dir).events()))
    messages_df = topic.read(spark)
    if messages_df.count() != sent_count:
        raise ReconciliationError(
            f"The topic does not hold the {sent_count} messages that were sent."
        )
    payload_fields = F.json_tuple("payload", "event_id", "event_time").alias(
        "event_id", "wire_time"
    )
    return messages_df.select("msg_key", "payload", payload_fields)


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across the topic's partitions and the most frequent session key in each."""
    return delivery.partition_balance(Dataset(spark, data_dir).messages())


TOPIC_PARTITION_BALANCE_SQL = """
WITH top_keys AS (
    SELECT partition_no, msg_key AS top_key, count(*) AS top_key_messages
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partition_no, count(*) AS messages, coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes,
       count(*) / (SELECT count(*) FROM topic_messages) AS share, top_key, top_key_messages
FROM topic_messages LEFT JOIN top_keys USING (partition_no) GROUP BY partition_no, top_key, top_key_messages
"""


def consumer_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report each consumer group's lag per partition."""
    dataset = Dataset(spark, data_dir)
    return delivery.consumer_lag(dataset.messages(), dataset.commits(), as_of)


CONSUMER_LAG_SQL = f"""
WITH positions AS ({_POSITIONS}), offered AS (
    SELECT unnest((SELECT list(DISTINCT consumer_group) FROM positions)) AS consumer_group,
           partition_no, log_offset, appended_at
    FROM topic_messages
)
SELECT consumer_group, partition_no, next_offset, count(*) FILTER (coalesce(log_offset >= next_offset, true)) AS unread,
       min(appended_at) FILTER (coalesce(log_offset >= next_offset, true)) AS oldest_unread_at,
       coalesce(epoch({SNAPSHOT_TIME_LITERAL}) - floor(epoch(oldest_unread_at)), 0)::BIGINT AS seconds_behind
FROM offered LEFT JOIN positions USING (consumer_group, partition_no)
GROUP BY consumer_group, partition_no, next_offset
"""


def delivery_audit(
    spark: SparkSession, data_dir: str, group: str = LOADER_GROUP
) -> DataFrame:
    """Reconcile the events table against the topic to find lost, duplicated and pending events."""
    dataset = Dataset(spark, data_dir)
    return delivery.delivery_audit(
        dataset.messages(), dataset.commits(), dataset.events(), group
    )


DELIVERY_AUDIT_SQL = f"""
WITH offered AS (
    SELECT event_id, count(*) AS sent, count(*) FILTER (log_offset < next_offset) AS consumed
    FROM ({VALID_MESSAGES_SQL}) LEFT JOIN ({LOADER_POSITIONS_SQL}) USING (partition_no) GROUP BY event_id
), counted AS (
    SELECT *, (SELECT count(*) FROM web_events WHERE event_id = offered.event_id) AS stored_rows FROM offered
)
SELECT *,
       CASE WHEN stored_rows < consumed THEN 'lost' WHEN stored_rows > sent THEN 'surplus' ELSE 'pending' END AS status
FROM counted WHERE stored_rows <> sent
"""
