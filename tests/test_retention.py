"""Tests that retention purges expired days from the lake without losing or duplicating bars."""

from datetime import date
from pathlib import Path

import pytest

from candlemill.jobs import compaction, retention
from candlemill.sources.day_folders import write_day_lines
from candlemill.sources.lake import list_input_folders, read_lake, read_retired_files
from tests.building import (
    read_data_files,
    read_json_lines,
    publish_and_ingest,
    record,
    table,
    collect_sorted_tuples,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    date(2024, 8, day) for day in range(5, 10)
)


def make_bars(*days: date) -> list[dict]:
    return [record("A", str(day), 1.5) for day in days]


def test_purges_only_expired_and_fully_compacted_days(spark, consumer):
    publish_and_ingest(
        spark,
        consumer,
        *make_bars(WEDNESDAY, MONDAY, MONDAY, TUESDAY, FRIDAY),
        b"no day"
    )
    compaction.compact_range(spark, consumer.lake, consumer.store, MONDAY, FRIDAY)
    publish_and_ingest(spark, consumer, *make_bars(TUESDAY, THURSDAY), first_id=10)
    # Deliberately corrupt Wednesday's compacted record.
    corrupt_rows = [("2024/08/07", 0, '{"Sequence":0}')]
    write_day_lines(
        spark.createDataFrame(
            corrupt_rows, "folder string, sequence bigint, line_text string"
        ),
        consumer.store,
    )
    files_before = read_data_files(consumer.lake), read_data_files(consumer.store)

    assert retention.purge_expired_days(
        spark, consumer.lake, consumer.store, FRIDAY
    ) == [MONDAY]
    assert (
        read_data_files(consumer.lake),
        read_data_files(consumer.store),
    ) == files_before
    [(file, day, bar_count)] = collect_sorted_tuples(
        read_retired_files(spark, consumer.lake)
    )
    assert (day, bar_count) == (MONDAY, 2)

    Path(consumer.lake, file).unlink()
    remaining_counts = dict(
        collect_sorted_tuples(compaction.landed_bars(spark, consumer.lake))
    )
    assert remaining_counts == {
        None: 1,
        TUESDAY: 2,
        WEDNESDAY: 1,
        THURSDAY: 1,
        FRIDAY: 1,
    }


def test_purged_day_keeps_compacted_bars_after_late_data_and_archive_restore(
    spark, consumer
):
    job_args = spark, consumer.lake, consumer.store
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, MONDAY))
    compaction.compact_days(*job_args, [MONDAY])
    assert [retention.purge_expired_days(*job_args, FRIDAY) for _ in range(2)] == [
        [MONDAY],
        [],
    ]

    publish_and_ingest(spark, consumer, *make_bars(MONDAY), first_id=10)
    assert collect_sorted_tuples(read_lake(spark, consumer.lake), "message_id") == [
        (10,)
    ]
    for pending_count in (1, 0):
        assert collect_sorted_tuples(compaction.recompact_stale_days(*job_args)) == [
            (MONDAY, pending_count)
        ]
    compaction.compact_days(*job_args, [MONDAY])
    assert [line["Sequence"] for line in read_json_lines(consumer.store)] == [0, 1, 10]

    archive_df = table(
        spark,
        "archive_lines",
        [{"line_id": 1, "folder": "2024/08/05", "line_text": '{"Ticker": "OLD"}'}],
    )
    compaction.restore_archive(archive_df, consumer.store)
    assert list(read_data_files(consumer.store)) == ["2024/08/05/part-00000.json"]
    assert [line.get("Sequence") for line in read_json_lines(consumer.store)] == [
        None,
        0,
        1,
        10,
    ]


def test_recompaction_does_not_read_files_of_purged_days(spark, consumer):
    job_args = spark, consumer.lake, consumer.store
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, TUESDAY))
    compaction.recompact_stale_days(*job_args)
    assert retention.purge_expired_days(*job_args, TUESDAY) == [MONDAY]
    publish_and_ingest(spark, consumer, *make_bars(TUESDAY, WEDNESDAY), first_id=10)
    # Deliberately corrupt Monday's file so that any read fails checksum verification.
    Path(consumer.store, "2024/08/05/part-00000.json").write_text("damaged\n")

    assert collect_sorted_tuples(compaction.recompact_stale_days(*job_args)) == [
        (TUESDAY, 1),
        (WEDNESDAY, 1),
    ]


def test_input_date_partitions_are_listed_without_reading_files(spark, consumer):
    assert list_input_folders(read_lake(spark, consumer.lake)) == []
    publish_and_ingest(
        spark, consumer, *make_bars(TUESDAY, MONDAY, MONDAY, date(987, 6, 5)), None
    )
    lake_df = read_lake(spark, consumer.lake)
    for file in read_data_files(consumer.lake):
        Path(consumer.lake, file).write_bytes(b"")
    assert list_input_folders(lake_df) == ["0987/06/05", "2024/08/05", "2024/08/06"]


def test_backlog_counts_duplicate_ids_but_excludes_undated_bars_and_later_arrivals(
    spark, consumer
):
    job_args = spark, consumer.lake, consumer.store
    publish_and_ingest(spark, consumer, None, b"", {"Date": None}, first_id=20)
    assert compaction.recompact_stale_days(*job_args).isEmpty()
    assert retention.purge_expired_days(*job_args, FRIDAY) == []

    for _ in range(2):
        publish_and_ingest(spark, consumer, {"Ticker": None, "Date": str(MONDAY)})
    backlog_df = compaction.recompact_stale_days(*job_args)
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, TUESDAY), first_id=10)
    assert collect_sorted_tuples(backlog_df) == [(MONDAY, 2)]
    assert [line["Sequence"] for line in read_json_lines(consumer.store)] == [0, 0]


def test_failed_purge_can_be_retried_and_preserves_concurrently_ingested_bars(
    spark, consumer, monkeypatch
):
    job_args = (spark, consumer.lake, consumer.store)
    original_retire_files = retention.retire_files
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, MONDAY))
    compaction.compact_days(*job_args, [MONDAY])

    def raise_disk_full(*args):
        raise OSError("disk full")

    def ingest_then_retire_files(*args):
        publish_and_ingest(spark, consumer, *make_bars(MONDAY), first_id=10)
        original_retire_files(*args)

    monkeypatch.setattr(retention, "retire_files", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        retention.purge_expired_days(*job_args, FRIDAY)
    compaction.compact_days(*job_args, [MONDAY])
    monkeypatch.setattr(retention, "retire_files", ingest_then_retire_files)

    assert retention.purge_expired_days(*job_args, FRIDAY) == [MONDAY]
    assert [line["Sequence"] for line in read_json_lines(consumer.store)] == [0, 1]
    assert collect_sorted_tuples(read_lake(spark, consumer.lake), "message_id") == [
        (10,)
    ]
