"""Message topics backed by Kafka or by a directory of Parquet files.

Both return the columns ``message_id``, ``topic_partition``, ``topic_offset``, ``sent_at``, ``payload``, ``headers``
and ``version``. Both publish DataFrames with a string ``key``, a string ``message``, a string-to-string ``headers``
map and a ``version``.

Tasks publish in parallel with no ordering guarantee. Each message therefore carries its version in a header, prefixed
with a sequence number that increases with each ``publish`` call. Readers order bars by that version, not by arrival.
"""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

import numpy as np
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    create_map,
    element_at,
    get,
    lit,
    localtimestamp,
    map_concat,
    map_entries,
    map_from_arrays,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    split,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from candlemill.schemas import VERSION_TYPE
from candlemill.session import get_shuffle_parallelism
from candlemill.sources.filesystem import FileSystem, read_parquet_or_empty
from candlemill.sources.spreading import has_few_splits
from candlemill.sources.tables import MESSAGE_SCHEMA

TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, headers map<string, string>"

_KAFKA_PARTITION_BITS = 16
_ROW_NUMBER_BITS = 33
_VERSION_HEADER = "bar_version"


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish the messages with versions higher than those of all previously published messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        """Stream messages from the earliest offset. With ``spread``, use enough partitions to occupy all cores."""


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files. Concurrent publishers are not supported.

    Recorded messages have a null ``version`` and are ordered by message ID.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append the messages. Each task writes to its own topic partition, continuing from the last stored offset."""
        by_partition = self.read(messages.sparkSession).groupBy("topic_partition")
        end_positions = by_partition.agg(
            F.max("topic_offset") + 1, F.max("message_id") + 1
        ).collect()
        first_id = max((next_id for _, _, next_id in end_positions), default=0)
        next_offsets = {partition: offset for partition, offset, _ in end_positions}
        start_offsets = [
            next_offsets.get(partition, 0)
            for partition in range(max(next_offsets, default=0) + 1)
        ]

        # The low bits of monotonically_increasing_id() hold the row number within the partition.
        partition = spark_partition_id()
        row_id = col("number")
        start_offset = coalesce(
            get(lit(np.array(start_offsets, np.int64)), partition), lit(0)
        )
        _with_version_header(messages, first_id).withColumn(
            "number", monotonically_increasing_id()
        ).select(
            (row_id + first_id).alias("message_id"),
            partition.alias("topic_partition"),
            (start_offset + row_id % 2**_ROW_NUMBER_BITS).alias("topic_offset"),
            localtimestamp().alias("sent_at"),
            col("message").cast("binary").alias("payload"),
            "headers",
        ).write.mode(
            "append"
        ).parquet(
            self.path
        )

    def receive(self, messages: DataFrame) -> None:
        """Append messages read from another topic, preserving their IDs and timestamps."""
        messages.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_version_from_header(
            read_parquet_or_empty(spark, self.path, TOPIC_SCHEMA)
        )

    def read_stream(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        stream = _with_version_from_header(
            read_file_stream(spark, self.path, TOPIC_SCHEMA, self.files_per_batch)
        )
        if spread and has_few_splits(self.read(spark)):
            return stream.repartition(get_shuffle_parallelism(spark), "message_id")
        return stream


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def publish(self, messages: DataFrame) -> None:
        records = to_kafka_records(
            _with_version_header(messages, time.time_ns() // 1000)
        )
        records.write.format(self.connector).options(**self.writer_options()).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession, spread: bool = False) -> DataFrame:
        min_partitions = spark.sparkContext.defaultParallelism if spread else 1
        return self._load(spark.readStream.option("minPartitions", min_partitions))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return from_kafka_records(
            reader.format(self.connector).options(**self.reader_options()).load()
        )


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name?option=value``, otherwise a file topic at that path."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    return FileTopic(address)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, creating the directory if it does not exist."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        fs.make_folder(path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = transform(
        map_entries(col("headers").cast("map<string, string>")),
        lambda header: struct(
            header["key"].alias("key"), header["value"].cast("binary").alias("value")
        ),
    )
    return messages.select(
        "key", col("message").alias("value"), headers.alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema.

    IDs are unique but only ordered within a Kafka partition, and other producers may omit the key. Messages without
    a version therefore get one derived from their timestamp, partition and offset.
    """
    headers = col("headers")

    def get_last_header_value(key):
        return element_at(F.filter(headers, lambda header: header["key"] == key), -1)[
            "value"
        ].cast("string")

    header_keys = array_distinct(headers["key"])
    messages = records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
            "message_id"
        ),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        col("value").alias("payload"),
        map_from_arrays(
            header_keys, transform(header_keys, get_last_header_value)
        ).alias("headers"),
        array(unix_micros("timestamp"), "partition", "offset").alias("arrival"),
    )
    return (
        _with_version_from_header(messages)
        .withColumn("version", coalesce("version", "arrival"))
        .drop("arrival")
    )


def _with_version_header(messages: DataFrame, sequence_number: int) -> DataFrame:
    """Add a header containing each message's version, prefixed with ``sequence_number``."""
    version = concat_ws(
        ",", lit(str(sequence_number)), col("version").cast("array<string>")
    )
    headers = coalesce(col("headers").cast("map<string, string>"), create_map())
    return messages.withColumn(
        "headers", map_concat(headers, create_map(lit(_VERSION_HEADER), version))
    )


def _with_version_from_header(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "version", split(col("headers")[_VERSION_HEADER], ",").try_cast(VERSION_TYPE)
    )
