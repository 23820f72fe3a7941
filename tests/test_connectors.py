"""Tests for the Kafka and Elasticsearch jobs, using file-backed fake connectors."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from candlemill.jobs.compaction import recompact_stale_days
from candlemill.jobs.index import build_index
from candlemill.sources.lake import read_lake
from candlemill.sources.search_index import ELASTICSEARCH_CONNECTOR, index_table
from candlemill.sources.topics import KafkaTopic
from candlemill.streaming.triggers import ZERO_INTERVAL
from tests.building import record, collect_sorted_tuples


def make_fake_connector(format_name: str) -> type[DataSource]:
    """Create a data source that appends rows to the file in its ``log`` option and reads them as Kafka records."""

    class LogReaderWriter(DataSourceWriter, DataSourceReader):
        def __init__(self, path):
            self.path = Path(path)

        def write(self, rows):
            for row in rows:
                with self.path.open("a") as log_file:
                    log_file.write(
                        json.dumps(
                            row.asDict(), default=lambda raw: bytes(raw).decode()
                        )
                        + "\n"
                    )
            return WriterCommitMessage()

        def read(self, partition):
            for line_number, line in enumerate(self.path.read_text().splitlines()):
                entry = json.loads(line)
                partition, offset, day = entry.get("place", (0, line_number, 1))
                headers = [
                    (key, value.encode()) for key, value in entry.get("headers", [])
                ]
                yield entry["value"].encode(), partition, offset, datetime(
                    2024, 1, day
                ), headers

    class LogStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, path):
            self.log = LogReaderWriter(path)

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(self.log.read(None))
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.read(None))[start["offset"] : end["offset"]])

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            headers_ddl = "headers array<struct<key string, value binary>>"
            return f"value binary, partition int, offset bigint, timestamp timestamp, {headers_ddl}"

        def reader(self, schema):
            return LogReaderWriter(self.options["log"])

        def simpleStreamReader(self, schema):
            return LogStreamReader(self.options["log"])

        def writer(self, schema, overwrite):
            return LogReaderWriter(self.options["log"])

    return FakeDataSource


def test_latest_unkeyed_message_is_indexed_regardless_of_partition(
    spark, consumer, tmp_path
):
    kafka_records = [(0, 900, 1, 10.0), (1, 100, 2, 12.0), (2, 500, 1, 11.0)]
    entries = (
        {"value": json.dumps(record("A", "2024-01-01", close)), "place": metadata}
        for *metadata, close in kafka_records
    )
    (tmp_path / "log").write_text(
        "".join(json.dumps(entry) + "\n" for entry in entries)
    )
    spark.dataSource.register(make_fake_connector("broker"))
    topic = KafkaTopic(
        "broker.example:9092", "bars", {"log": f"{tmp_path}/log"}, connector="broker"
    )

    with replace(consumer, bars=topic).running(spark, ZERO_INTERVAL) as streams:
        streams.ingest.processAllAvailable()
    recompact_stale_days(spark, consumer.lake, consumer.store)
    build_index(spark, consumer.store, f"{tmp_path}/index")
    assert collect_sorted_tuples(
        index_table(spark, f"{tmp_path}/index").read(), "close"
    ) == [(12,)]


def test_ingest_writes_kafka_stream_to_lake(spark, consumer, tmp_path):
    (tmp_path / "log").write_text(
        json.dumps({"value": json.dumps(record("A", "2024-01-02", 2.5))}) + "\n"
    )
    spark.dataSource.register(make_fake_connector("broker"))
    topic = KafkaTopic(
        "broker.example:9092", "bars", {"log": f"{tmp_path}/log"}, connector="broker"
    )

    with replace(consumer, bars=topic).running(spark, ZERO_INTERVAL) as streams:
        streams.ingest.processAllAvailable()
    assert collect_sorted_tuples(
        read_lake(spark, consumer.lake), "ticker", "close_price", "day"
    ) == [("A", 2.5, "02")]


def test_elasticsearch_documents_use_published_field_names(spark, tmp_path):
    folder = tmp_path / "store/2024/01/01"
    folder.mkdir(parents=True)
    (folder / "part-00000.json").write_text(
        json.dumps(record("A", "2024-01-01", 2.5)) + "\n{}\n"
    )
    spark.dataSource.register(make_fake_connector(ELASTICSEARCH_CONNECTOR))

    assert (
        build_index(
            spark,
            f"{tmp_path}/store",
            f"es://search.example:9200/bars?log={tmp_path}/log",
        )
        == 1
    )
    document = json.loads((tmp_path / "log").read_text())
    assert (
        document.items()
        > {
            "ticker_date": "A_2024-01-01",
            "close": 2.5,
            "SMA_5": 2.5,
            "Trend": "Sideways",
        }.items()
    )
    assert len(document) == 19
