"""Tests for file-backed topics and conversion to and from Kafka records. The broker address is a placeholder."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, length, lit
from candlemill.operators.topic_audits import audit_partitions
from candlemill.sources.tables import read_table
from candlemill.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.building import collect_column, table, collect_sorted_tuples


def read_json_payloads(
    spark, topic: FileTopic, order_by: str = "message_id"
) -> list[dict]:
    return [
        json.loads(payload)
        for payload in collect_column(topic.read(spark), "payload", order_by)
    ]


def test_open_topic_selects_topic_type_from_uri():
    assert open_topic("hdfs://cluster/topics/bars") == FileTopic(
        "hdfs://cluster/topics/bars"
    )
    topic = open_topic("kafka://broker.example:9092/bars?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic(
        "broker.example:9092", "bars", {"maxOffsetsPerTrigger": "5"}
    )
    assert (
        topic.reader_options().items()
        > {"subscribe": "bars", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.writer_options().items()
        > {"topic": "bars", "kafka.bootstrap.servers": "broker.example:9092"}.items()
    )


def test_messages_round_trip_through_kafka_records(spark):
    rows = [("A", "first", {"file_id": "7"}), ("A", "second", {})]
    messages_df = spark.createDataFrame(
        rows, "key string, message string, headers map<string, string>"
    )
    kafka_df = to_kafka_records(messages_df).withColumns(
        {
            "value": col("value").cast("binary"),
            "partition": lit(2),
            "offset": length("value").cast("bigint"),
            "timestamp": lit(datetime(2024, 1, 1)),
        }
    )
    received_df = from_kafka_records(kafka_df)

    assert collect_column(received_df, "payload", "message_id") == [b"first", b"second"]
    assert collect_column(received_df, "headers", "message_id") == [
        {"file_id": "7"},
        {},
    ]
    assert collect_sorted_tuples(received_df, "topic_partition", "topic_offset") == [
        (2, 5),
        (2, 6),
    ]
