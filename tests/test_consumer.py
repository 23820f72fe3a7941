"""Tests for the consumer's ingest and compaction streams. The malformed payloads are synthetic test data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from candlemill.sources.lake import read_lake
from candlemill.streaming.triggers import ZERO_INTERVAL, AVAILABLE_NOW
from tests.building import (
    read_data_files,
    read_json_lines,
    publish_and_ingest,
    merge_command,
    messages,
    record,
    collect_sorted_tuples,
)

BAR = record("A", "2024-08-09", 10.0)


def test_malformed_messages_are_written_to_default_partition_and_counted(
    spark, consumer
):
    publish_and_ingest(
        spark,
        consumer,
        BAR,
        None,
        b"",
        b"\xff",
        b'{"Date": "2024-08-09"',
        record("A", "2024/08/09", 1.0),
    )

    assert consumer.report_undated(spark) == 5
    ingested_rows = collect_sorted_tuples(
        read_lake(spark, consumer.lake), "message_id", "year", "month", "day"
    )
    assert ingested_rows == [
        (0, "2024", "08", "09"),
        *((message_id, None, None, None) for message_id in range(1, 6)),
    ]
    year_partitions = {path.split("/")[0] for path in read_data_files(consumer.lake)}
    assert year_partitions == {"year=2024", "year=__HIVE_DEFAULT_PARTITION__"}


def test_undated_count_accumulates_across_batches_and_restarts(spark, consumer):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    consumer = replace(consumer, bars=replace(consumer.bars, files_per_batch=1))
    for i in range(4):
        consumer.bars.receive(messages(session, b"{", BAR, first_id=2 * i).coalesce(1))
    assert (
        publish_and_ingest(session, consumer, b"{", first_id=8).lastProgress.batchId
        == 4
    )
    publish_and_ingest(session, consumer, b"{", first_id=9)
    assert consumer.report_undated(session) == 6


def test_crash_before_checkpoint_commit_creates_no_duplicates(spark, consumer):
    publish_and_ingest(spark, consumer, BAR, BAR)
    publish_and_ingest(spark, consumer, BAR, first_id=2)
    for commit_file in Path(consumer.state, "ingest/commits").glob("*1*"):
        commit_file.unlink()
    publish_and_ingest(spark, consumer, BAR, first_id=3)

    assert collect_sorted_tuples(read_lake(spark, consumer.lake), "message_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_streams_run_concurrently_and_restart_is_idempotent(spark, consumer):
    commands = [
        *map(merge_command, ["2024-8-9", "2024/08/10", "soon"]),
        {"command": "drop"},
        None,
    ]
    with consumer.running(spark, ZERO_INTERVAL) as streams:
        for i in range(2):
            consumer.bars.receive(messages(spark, BAR, b"{", first_id=2 * i))
            streams.ingest.processAllAvailable()
            consumer.commands.receive(
                messages(spark, *commands, first_id=5 * i).coalesce(1)
            )
            streams.compaction.processAllAvailable()
            assert len(read_json_lines(consumer.store)) == i + 1
    assert not any(query.isActive for query in streams)

    lake_files = read_data_files(consumer.lake)
    store_files = read_data_files(consumer.store)
    consumer.catch_up(spark)
    assert (read_data_files(consumer.lake), read_data_files(consumer.store)) == (
        lake_files,
        store_files,
    )
    assert list(store_files) == ["2024/08/09/part-00000.json"]
    assert collect_sorted_tuples(consumer.command_log(spark)) == [
        ("bad_date", None, 2),
        ("not_merge", None, 2),
        ("ok", date(2024, 8, 9), 2),
        ("ok", date(2024, 8, 10), 2),
        ("unreadable", None, 2),
    ]


def test_command_batch_replay_is_idempotent(spark, consumer):
    consumer.bars.receive(messages(spark, BAR))
    consumer.commands.receive(messages(spark, merge_command("2024-08-09")))
    consumer.catch_up(spark)
    store_files = read_data_files(consumer.store)
    for commit_file in Path(consumer.state, "compaction/commits").iterdir():
        commit_file.unlink()
    consumer.catch_up(spark)

    assert read_data_files(consumer.store) == store_files
    assert collect_sorted_tuples(consumer.command_log(spark)) == [
        ("ok", date(2024, 8, 9), 1)
    ]


def test_merge_command_on_empty_lake_writes_nothing(spark, consumer):
    consumer.commands.receive(messages(spark, merge_command("2024-08-09")))
    consumer.start_compaction(spark, AVAILABLE_NOW).awaitTermination()
    assert not Path(consumer.store).exists()


def test_write_failure_propagates_and_stops_both_streams(spark, consumer):
    publish_and_ingest(spark, consumer, BAR)
    consumer.commands.receive(messages(spark, merge_command("2024-08-09")))
    Path(consumer.store).write_text("a file where the store's folder should be")

    with pytest.raises(StreamingQueryException), consumer.running(
        spark, ZERO_INTERVAL
    ) as streams:
        streams.wait()
    assert not any(query.isActive for query in streams)
