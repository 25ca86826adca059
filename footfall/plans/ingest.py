"""Plans that ingest an exported topic into a temporary warehouse."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.measures import count_sum, money_sum
from footfall.plans.delivery import (
    DECODE_EVENTS_SQL,
    DECODED_MESSAGES_SQL,
    LOADER_POSITIONS_SQL,
    MESSAGE_FIELDS_SQL,
    VALID_MESSAGES_SQL,
)
from footfall.plans.snapshot import (
    LOADER_GROUP,
    SNAPSHOT_TIME,
    SNAPSHOT_TIME_LITERAL,
    create_temp_warehouse,
)
from footfall.reports.minutes import merge_partial_aggregates, daily_coverage
from footfall.schema import EVENT_COLUMNS
from footfall.sources.dataset import Dataset
from footfall.sources.messages import Field
from footfall.sources.table import MONTH_COLUMN
from footfall.sources.topic import get_committed_offsets
from footfall.sources.warehouse import Warehouse
from footfall.streaming.loader import Loader
from footfall.upkeep import inserts, quarantine, rollup
from footfall.upkeep.retention import RETENTION
from footfall.upkeep.routine import TableMaintenance

# A subset of the event schema, plus two optional fields that only some producers send.
APP_EVENT_FIELDS = (
    Field("event_id", "uuid"),
    Field("event_time", "timestamp"),
    Field("event_type", "string"),
    Field("user_id", "unsigned"),
    Field("price", "decimal(10,2)", default=0),
    Field("app_version", "string", default=""),
    Field("consent", "boolean", default=False),
)


def ingest_topic_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming loader until it has caught up with the topic, and return the events table."""
    warehouse = create_temp_warehouse(spark)
    with Loader(warehouse, Dataset(spark, data_dir).topic()).caught_up():
        return warehouse.events.read().select(*EVENT_COLUMNS)


INGEST_TOPIC_LIVE_SQL = DECODE_EVENTS_SQL


def ingest_topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's backlog in bounded batches, and report stored and rejected counts per partition."""
    loader = Loader(create_temp_warehouse(spark), Dataset(spark, data_dir).topic())
    loader.drain()
    return loader.progress()


INGEST_TOPIC_BACKLOG_SQL = f"""
SELECT partition_no, count(*) AS messages, count(*) - count(reason) AS stored, count(reason) AS rejected,
       max(log_offset) + 1 AS next_offset, min(event_time) FILTER (reason IS NULL) AS earliest_event,
       max(event_time) FILTER (reason IS NULL) AS latest_event
FROM ({DECODED_MESSAGES_SQL}) GROUP BY partition_no
"""


def ingest_resume_committed(
    spark: SparkSession, data_dir: str, group: str = LOADER_GROUP
) -> DataFrame:
    """Resume ingestion from a consumer group's committed offsets, and report the rows added per month."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    table = warehouse.events.create()
    before_df = table.read(table.append(dataset.events()))
    Loader(
        warehouse,
        dataset.topic(),
        start=get_committed_offsets(dataset.commits(), group),
    ).drain()

    df = before_df.select(MONTH_COLUMN, F.lit(1).alias("before")).unionByName(
        table.read(), allowMissingColumns=True
    )
    return df.groupBy(MONTH_COLUMN).agg(
        count_sum("before").alias("rows_before"),
        (F.count("price") - count_sum("before")).alias("rows_added"),
        F.count("price").alias("rows_after"),
        money_sum("price").alias("price_total"),
    )


INGEST_RESUME_COMMITTED_SQL = f"""
SELECT strftime(event_time, '%Y%m')::INTEGER AS event_month, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after, sum(price)::DECIMAL(18, 2) AS price_total
FROM (
    SELECT event_time, price, false AS is_new FROM web_events
    UNION ALL
    SELECT event_time, price, true FROM ({VALID_MESSAGES_SQL}) LEFT JOIN ({LOADER_POSITIONS_SQL}) USING (partition_no)
    WHERE next_offset IS NULL OR log_offset >= next_offset
)
GROUP BY ALL
"""


def topic_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from topic to events table to minute rollup, and reconcile the rollup with the table."""
    warehouse = create_temp_warehouse(spark)
    rollup.enable_rollup(warehouse)
    Loader(warehouse, Dataset(spark, data_dir).topic()).drain()
    rollup.validate_partials(warehouse.events.read(), warehouse.minute_rollup.read())
    return merge_partial_aggregates(warehouse.minute_rollup.read())


TOPIC_TO_DASHBOARD_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute, event_type, count(*) AS events, sum(price)::DECIMAL(18, 2) AS revenue
FROM ({VALID_MESSAGES_SQL}) GROUP BY ALL
"""


def ingest_health(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report whether the loader is running, what it consumes and whether it is lagging."""
    loader = Loader(create_temp_warehouse(spark), Dataset(spark, data_dir).topic())
    with loader.caught_up():
        return loader.health(as_of).drop("error")


def merge_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into the existing table, inserting only the missing events."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    inserts.insert_events(warehouse, dataset.events())
    return inserts.merge_missing_events(warehouse, dataset.messages())


MERGE_MISSING_EVENTS_SQL = f"""
{DECODE_EVENTS_SQL} WHERE event_id NOT IN (SELECT event_id FROM web_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, partition_no, log_offset) = 1
"""


def ingest_with_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Resume ingestion with retention and compaction enabled, and compare the table and rollup by day."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    inserts.insert_events(warehouse, dataset.events())
    rollup.enable_rollup(warehouse)
    topic = dataset.topic()
    num_batches = len(topic.read(spark).inputFiles()) // topic.files_per_batch
    maintenance = TableMaintenance(
        lambda: as_of, retention, every_batches=num_batches // 2 + 1
    )
    Loader(
        warehouse,
        topic,
        get_committed_offsets(dataset.commits(), topic.group),
        upkeep=maintenance,
    ).drain()
    return daily_coverage(warehouse.events.read(), warehouse.minute_rollup.read())


INGEST_WITH_UPKEEP_SQL = f"""
SELECT event_time::DATE AS event_day, event_type, count(*) AS rollup_events,
       sum(price)::DECIMAL(18, 2) AS rollup_revenue,
       count(*) FILTER (is_kept) AS kept_events, sum(if(is_kept, price, 0))::DECIMAL(18, 2) AS kept_revenue
FROM (
    SELECT *, date_trunc('second', event_time) + INTERVAL 90 DAY > {SNAPSHOT_TIME_LITERAL} AS is_kept
    FROM (
        SELECT event_time, event_type, price FROM web_events
        UNION ALL
        SELECT event_time, event_type, price
        FROM ({VALID_MESSAGES_SQL}) LEFT JOIN ({LOADER_POSITIONS_SQL}) USING (partition_no)
        WHERE next_offset IS NULL OR log_offset >= next_offset
    )
)
GROUP BY ALL
"""


def ingest_mapped_columns(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = APP_EVENT_FIELDS
) -> DataFrame:
    """Ingest the topic into a table with a custom schema, and return that table."""
    warehouse = Warehouse(spark, create_temp_warehouse(spark).path, fields)
    Loader(warehouse, Dataset(spark, data_dir).topic()).drain()
    return warehouse.events.read().drop(MONTH_COLUMN)


INGEST_MAPPED_COLUMNS_SQL = f"""
WITH {MESSAGE_FIELDS_SQL}, maps AS (
    SELECT list(key) FILTER (kind <> 'null') AS given,
           map_from_entries(list((key, text)) FILTER (kind = 'string')) AS texts,
           map_from_entries(list((key, text)) FILTER (kind = 'number')) AS numbers,
           map_from_entries(list((key, text)) FILTER (kind = 'boolean')) AS flags
    FROM fields GROUP BY partition_no, log_offset
), typed AS (
    SELECT if(TRY_CAST(texts['event_id'] AS UUID)::VARCHAR = lower(texts['event_id']), lower(texts['event_id']), NULL)
               AS event_id,
           if(strftime(TRY_CAST(texts['event_time'] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = texts['event_time'],
              TRY_CAST(texts['event_time'] AS TIMESTAMPTZ), NULL) AS event_time,
           texts['event_type'] AS event_type,
           if(regexp_full_match(numbers['user_id'], '[0-9]+'), TRY_CAST(numbers['user_id'] AS BIGINT), NULL) AS user_id,
           TRY_CAST(if('price' IN given, numbers['price'], '0') AS DECIMAL(10, 2)) AS price,
           if('app_version' IN given, texts['app_version'], '') AS app_version,
           if('consent' IN given, flags['consent'] = 'true', false) AS consent
    FROM maps
)
FROM typed WHERE COLUMNS(*) IS NOT NULL
"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay the corrections for quarantined messages, and report each message's outcome."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    Loader(warehouse, dataset.topic()).drain()
    quarantine.replay_corrections(warehouse, dataset.corrections())
    return quarantine.get_replay_outcomes(warehouse, dataset.corrections())


REPLAY_QUARANTINE_SQL = f"""
WITH messages AS ({DECODED_MESSAGES_SQL}), offered AS (
    WITH topic_messages AS (
        SELECT DISTINCT 0 AS partition_no, correction_id AS log_offset, payload FROM message_corrections
    )
    SELECT log_offset AS correction_id, {", ".join(EVENT_COLUMNS)} FROM ({VALID_MESSAGES_SQL})
), held AS (
    SELECT partition_no, log_offset FROM messages WHERE reason IS NOT NULL
), loaded AS (
    FROM held JOIN message_corrections USING (partition_no, log_offset) JOIN offered USING (correction_id)
    QUALIFY row_number() OVER (PARTITION BY partition_no, log_offset ORDER BY corrected_at, correction_id) = 1
), counted AS (
    SELECT event_id, count(*) AS stored_rows
    FROM (SELECT event_id FROM messages WHERE reason IS NULL UNION ALL SELECT event_id FROM loaded) GROUP BY event_id
), corrected AS (
    SELECT DISTINCT partition_no, log_offset, 'still_invalid' AS otherwise FROM message_corrections
)
SELECT partition_no, log_offset, if(correction_id IS NULL, coalesce(otherwise, 'uncorrected'), 'loaded') AS status,
       correction_id, {", ".join(EVENT_COLUMNS)}, stored_rows
FROM held LEFT JOIN loaded USING (partition_no, log_offset) LEFT JOIN corrected USING (partition_no, log_offset)
LEFT JOIN counted USING (event_id)
"""
