"""Tests for topic settings, Kafka connector options and publishing. Brokers and credentials are dummy values."""

import json

import pytest

from footfall import schema
from footfall.errors import SettingsError
from footfall.plans import delivery, ingest
from footfall.sources.messages import encode_events, decode_valid_events
from footfall.sources.topic import (
    LATEST,
    FolderTopic,
    from_kafka_records,
    topic_from_settings,
)
from tests.support import (
    assert_same_rows,
    make_event,
    make_df,
    sorted_event_ids,
    rows_of,
    run_sql,
)

SETTINGS = {
    "FOOTFALL_BROKERS": "broker.example:9092",
    "FOOTFALL_TOPIC": "clicks",
    "FOOTFALL_USERNAME": "loader",
    "FOOTFALL_PASSWORD": 'made"up\\word',
    "FOOTFALL_GROUP": "shop",
    "FOOTFALL_BATCH_MESSAGES": "500",
}


def test_reader_options_enable_tls_and_limit_batch_size():
    assert topic_from_settings(SETTINGS).reader_options(LATEST) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            'username="loader" password="made\\"up\\\\word";'
        ),
        "subscribe": "clicks",
        "groupIdPrefix": "shop",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_writer_options_enable_compression_and_acks_all():
    expected = {
        "topic": "clicks",
        "kafka.compression.type": "lz4",
        "kafka.acks": "all",
        "kafka.linger.ms": "50",
    }

    assert expected.items() <= topic_from_settings(SETTINGS).writer_options().items()


def test_partitions_without_committed_offset_start_from_earliest():
    options = topic_from_settings(
        SETTINGS | {"FOOTFALL_PARTITIONS": "3"}
    ).reader_options({1: 70})

    assert json.loads(options["startingOffsets"]) == {
        "clicks": {"0": -2, "1": 70, "2": -2}
    }
    with pytest.raises(SettingsError):
        topic_from_settings(SETTINGS).reader_options({1: 70})


@pytest.mark.parametrize(
    "name",
    ["FOOTFALL_BROKERS", "FOOTFALL_TOPIC", "FOOTFALL_USERNAME", "FOOTFALL_PASSWORD"],
)
def test_missing_broker_setting_raises_settings_error(name):
    with pytest.raises(SettingsError):
        topic_from_settings(SETTINGS | {name: ""})


def test_describe_and_repr_omit_password():
    topic = topic_from_settings(SETTINGS)

    assert "SCRAM-SHA-256" in topic.describe()
    assert "word" not in topic.describe() + repr(topic)


def test_kafka_records_are_converted_to_message_schema(spark):
    record_sql = "binary('k') AS key, binary('{}') AS value, 3 AS partition, 9L AS offset, now() AS timestamp"
    messages_df = from_kafka_records(spark.sql(f"SELECT {record_sql}"))

    assert messages_df.schema.simpleString() == schema.MESSAGE_SCHEMA.simpleString()
    assert rows_of(messages_df.drop("appended_at")) == [(3, 9, "k", "{}")]


def test_folder_topic_partitions_by_session_with_increasing_offsets(spark, tmp_path):
    topic = topic_from_settings({"FOOTFALL_TOPIC_FOLDER": str(tmp_path / "log")})
    first_batch, second_batch = (
        [make_event(session=i % 7) for i in range(20)] for _ in range(2)
    )
    assert isinstance(topic, FolderTopic)

    assert [
        topic.send(encode_events(make_df(spark, events)))
        for events in (first_batch, [], second_batch)
    ] == [20, 0, 20]

    messages_df = topic.read(spark)
    assert messages_df.select("msg_key", "partition_no").distinct().count() == 7
    assert messages_df.select("log_offset").distinct().count() == 40
    assert sorted_event_ids(
        decode_valid_events(messages_df.orderBy("log_offset").limit(20))
    ) == sorted_event_ids(first_batch)


def test_publish_events_sends_every_row(spark, data_dir):
    expected_sql = "SELECT session_id, event_id, strftime(event_time, '%Y-%m-%d %H:%M:%S.%g') FROM web_events"

    assert_same_rows(
        delivery.publish_events(spark, data_dir).drop("payload"),
        run_sql(data_dir, expected_sql),
    )


def test_ingest_health_after_consuming_all_messages(spark, awkward_data):
    expected_sql = f"""
        SELECT 'running', count(*), count(*) - count(reason), max(event_time) FILTER (reason IS NULL) AS latest,
               (epoch(TIMESTAMP '2024-05-10 18:00:00') - floor(epoch(latest)))::BIGINT
        FROM ({delivery.DECODED_MESSAGES_SQL})
    """
    assert_same_rows(
        ingest.ingest_health(spark, awkward_data).drop("source"),
        run_sql(awkward_data, expected_sql),
    )
