"""Tests for compacting daily lake partitions into the date-partitioned store."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, get, lit, raise_error, when

from candlemill.jobs import compaction
from candlemill.jobs.index import build_index
from candlemill.operators.messages import get_latest_merge_commands
from candlemill.sources import day_folders
from candlemill.sources.day_folders import read_day_records, write_day_lines
from candlemill.sources.filesystem import SUPERSEDED, FileSystem
from candlemill.sources.lake import (
    read_lake_day,
    read_lake_range,
    count_undated_messages,
)
from candlemill.sources.search_index import index_table
from candlemill.streaming.triggers import ZERO_INTERVAL
from tests.building import (
    collect_column,
    read_data_files,
    read_json_lines,
    publish_and_ingest,
    merge_command,
    messages,
    moment,
    record,
    table,
    collect_sorted_tuples,
)

MONDAY, TUESDAY, WEDNESDAY, SUNDAY = (date(2024, 8, day) for day in (5, 6, 7, 11))


def make_bars(day: date, count: int) -> list[dict]:
    return [record(f"T{i}", str(day), 1.5) for i in range(count)]


def test_compaction_writes_one_file_per_day_and_omits_null_fields(spark, consumer):
    publish_and_ingest(
        spark,
        consumer,
        {"Ticker": "A", "Date": str(MONDAY), "Close": None},
        *make_bars(TUESDAY, 1),
    )
    publish_and_ingest(
        spark,
        consumer,
        {"Date": str(MONDAY), "Time": "09:30", "Stock Splits": 2},
        b"no day",
        first_id=10,
    )

    assert compaction.compact_days(
        spark, consumer.lake, consumer.store, [MONDAY, SUNDAY]
    ) == [MONDAY]
    assert list(read_data_files(consumer.store)) == ["2024/08/05/part-00000.json"]
    assert read_json_lines(consumer.store) == [
        {"Ticker": "A", "Date": "2024-08-05", "Sequence": 0},
        {"Date": "2024-08-05", "Stock Splits": 2.0, "Time": "09:30", "Sequence": 10},
    ]


def test_compaction_is_idempotent_for_overlapping_ranges(spark, consumer):
    publish_and_ingest(
        spark,
        consumer,
        *make_bars(MONDAY, 3),
        *make_bars(TUESDAY, 3),
        *make_bars(TUESDAY, 3),
        *make_bars(WEDNESDAY, 1),
    )
    lake_files = read_data_files(consumer.lake)
    compaction.compact_range(spark, consumer.lake, consumer.store, MONDAY, TUESDAY)
    first_run_files = read_data_files(consumer.store)
    compaction.compact_range(spark, consumer.lake, consumer.store, TUESDAY, SUNDAY)

    assert first_run_files.items() < read_data_files(consumer.store).items()
    assert collect_sorted_tuples(compaction.compacted_bars(spark, consumer.store)) == [
        (MONDAY, 3),
        (TUESDAY, 6),
        (WEDNESDAY, 1),
    ]
    assert read_data_files(consumer.lake) == lake_files
    assert [path.name for path in Path(consumer.store).iterdir()] == ["2024"]


def test_date_range_read_prunes_partitions(spark, consumer):
    assert (
        count_undated_messages(spark, consumer.lake)
        == read_lake_range(spark, consumer.lake, MONDAY).count()
        == 0
    )
    publish_and_ingest(
        spark,
        consumer,
        *make_bars(MONDAY, 1),
        *make_bars(TUESDAY, 2),
        *make_bars(SUNDAY, 4),
        b"no day",
    )

    midweek_df = read_lake_range(spark, consumer.lake, TUESDAY, WEDNESDAY)
    assert midweek_df.count() == 2 and {
        Path(file).parent.name for file in midweek_df.inputFiles()
    } == {"day=06"}
    assert collect_sorted_tuples(
        compaction.landed_bars(spark, consumer.lake, since=TUESDAY)
    ) == [(TUESDAY, 2), (SUNDAY, 4)]
    assert count_undated_messages(spark, consumer.lake) == 1


def test_lake_read_ignores_uncommitted_files(spark, consumer):
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, 2))
    committed_file = next(
        Path(consumer.lake).glob("year=2024/month=08/day=05/*.parquet")
    )
    shutil.copy(committed_file, committed_file.with_name("part-of-a-lost-task.parquet"))

    assert read_lake_day(spark, consumer.lake, MONDAY).count() == 2
    assert read_lake_day(spark, consumer.lake, SUNDAY).count() == 0
    assert compaction.compact_days(spark, consumer.lake, consumer.store, [MONDAY]) == [
        MONDAY
    ]


def test_skewed_day_is_written_in_parallel_and_merged_into_one_file(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    part_counts = []
    original_join_parts = day_folders._join_parts
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")

    def spy_join_parts(*args):
        part_counts.append(len(args[-1]))
        return original_join_parts(*args)

    monkeypatch.setattr(day_folders, "_join_parts", spy_join_parts)
    lines = session.range(20_000, numPartitions=8).selectExpr(
        "if(id < 5, '2024/08/06', '2024/08/05') AS folder",
        "id AS sequence",
        "to_json(struct(id)) AS line_text",
    )
    write_day_lines(lines, f"{tmp_path}/a [store]")

    assert min(part_counts) == 1 and max(part_counts) >= 4
    assert list(read_data_files(tmp_path / "a [store]")) == [
        "2024/08/05/part-00000.json",
        "2024/08/06/part-00000.json",
    ]
    assert sorted(line["id"] for line in read_json_lines(tmp_path)) == list(
        range(20_000)
    )


def test_join_files_uses_native_concat_when_supported(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    raw_fs_settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in raw_fs_settings.items():
        hadoop_conf.set(name, value)
    fs = FileSystem(spark, str(tmp_path))
    for name in raw_fs_settings:
        hadoop_conf.unset(name)
    for name in "abc":
        (tmp_path / name).write_text(f"{name}\n")

    assert fs.join_files([f"{tmp_path}/{name}" for name in "abc"], f"{tmp_path}/all")
    assert (tmp_path / "all").read_text() == "a\nb\nc\n"


def test_unexpected_files_move_to_superseded_without_stopping_command_stream(
    spark, consumer
):
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, 1), *make_bars(TUESDAY, 1))
    folder = Path(consumer.store, "2024/08/05")
    folder.mkdir(parents=True)
    for name in ("older.json", "stray.json"):
        (folder / name).write_text("{}\n")

    with consumer.running(spark, ZERO_INTERVAL) as streams:
        for message_id, day in enumerate([MONDAY, TUESDAY]):
            consumer.commands.receive(
                messages(spark, merge_command(str(day)), first_id=message_id)
            )
            streams.compaction.processAllAvailable()
    assert list(read_data_files(consumer.store)) == [
        "2024/08/05/part-00000.json",
        "2024/08/06/part-00000.json",
    ]
    superseded_files = Path(consumer.store, SUPERSEDED).glob("*/2024/08/05/*.json")
    assert sorted(path.name for path in superseded_files) == [
        "older.json",
        "stray.json",
    ]


def test_recompaction_preserves_restored_lines_and_adds_late_correction(
    spark, consumer, tmp_path
):
    lines = (json.dumps(bar) for bar in make_bars(MONDAY, 50))
    rows = (
        {"line_id": 900 + i, "folder": "2024/08/05", "line_text": text}
        for i, text in enumerate(lines)
    )
    compaction.restore_archive(table(spark, "archive_lines", rows), consumer.store)
    publish_and_ingest(spark, consumer, record("T0", str(MONDAY), 7.0))

    for pending_count in (1, 0):
        assert collect_sorted_tuples(
            compaction.recompact_stale_days(spark, consumer.lake, consumer.store)
        ) == [(MONDAY, pending_count)]
    compaction.compact_days(spark, consumer.lake, consumer.store, [MONDAY])
    assert list(read_data_files(consumer.store)) == ["2024/08/05/part-00000.json"]
    assert len(read_json_lines(consumer.store)) == 51
    build_index(spark, consumer.store, f"{tmp_path}/index")
    assert collect_sorted_tuples(
        index_table(spark, f"{tmp_path}/index").read(), "ticker", "close"
    )[:2] == [("T0", 7), ("T1", 1.5)]


def test_repair_report_classifies_days_as_fresh_stale_or_never_requested(
    spark, consumer
):
    publish_and_ingest(spark, consumer, *make_bars(MONDAY, 2), *make_bars(TUESDAY, 2))
    compaction.compact_range(spark, consumer.lake, consumer.store, MONDAY, TUESDAY)
    publish_and_ingest(
        spark, consumer, *make_bars(TUESDAY, 1), *make_bars(WEDNESDAY, 4), first_id=10
    )
    commands = messages(
        spark, *map(merge_command, ["2024-08-05", "2024-08-06", "2024/8/5", "soon"])
    )

    backlog = compaction.recompact_stale_days(spark, consumer.lake, consumer.store)
    assert collect_sorted_tuples(
        compaction.build_repair_report(
            backlog, get_latest_merge_commands(commands), consumer.store
        )
    ) == [
        (MONDAY, moment(2), 0, "fresh", 2),
        (TUESDAY, moment(1), 1, "stale", 3),
        (WEDNESDAY, None, 4, "never", 4),
    ]


def test_recompacts_only_stale_days(spark, consumer):
    publish_and_ingest(
        spark,
        consumer,
        *make_bars(MONDAY, 2),
        *make_bars(TUESDAY, 2),
        *make_bars(WEDNESDAY, 2),
    )
    compaction.compact_range(spark, consumer.lake, consumer.store, MONDAY, WEDNESDAY)
    publish_and_ingest(
        spark,
        consumer,
        *make_bars(MONDAY, 1),
        *make_bars(WEDNESDAY, 1),
        *make_bars(SUNDAY, 4),
        first_id=10,
    )
    fresh_file = Path(consumer.store, "2024/08/06/part-00000.json")
    mtime_before = fresh_file.stat().st_mtime_ns

    backlog = compaction.recompact_stale_days(
        spark, consumer.lake, consumer.store, since=TUESDAY
    )
    assert collect_sorted_tuples(backlog) == [(TUESDAY, 0), (WEDNESDAY, 1), (SUNDAY, 4)]
    counts = dict(
        collect_sorted_tuples(compaction.compacted_bars(spark, consumer.store))
    )
    assert counts == {MONDAY: 2, TUESDAY: 2, WEDNESDAY: 3, SUNDAY: 4}
    assert fresh_file.stat().st_mtime_ns == mtime_before


def test_failed_write_leaves_store_unchanged(spark, tmp_path):
    lines = spark.range(9).select(
        lit("2024/08/05").alias("folder"), col("id").alias("sequence")
    )
    write_day_lines(lines.withColumn("line_text", lit("{}")), str(tmp_path))
    files_before = read_data_files(tmp_path)

    failing_expr = when(col("sequence") == 5, raise_error("disk full")).otherwise(
        '{"Close": 1}'
    )
    with pytest.raises(Exception, match="disk full"):
        write_day_lines(lines.withColumn("line_text", failing_expr), str(tmp_path))
    assert read_data_files(tmp_path) == files_before


def test_store_path_supports_special_characters(spark, tmp_path):
    archive = table(
        spark,
        "archive_lines",
        [{"line_id": 1, "folder": "2024/08/05", "line_text": "{}"}],
    )
    compaction.restore_archive(archive, f"{tmp_path}/bars [old] 100%")
    assert read_data_files(tmp_path) == {
        "bars [old] 100%/2024/08/05/restored.json": b"{}\n"
    }


def test_restore_preserves_line_order_and_malformed_lines(spark, tmp_path):
    # The truncated JSON line is intentionally malformed.
    lines_by_id = {
        7: '{"Ticker": "LATER"} ',
        3: '{"Ticker": "EARLIER"}',
        5: '{"Ticker": "CUT',
        6: "{}",
        8: " ",
    }
    rows = (
        {"line_id": line_id, "folder": "2024/08/05", "line_text": text}
        for line_id, text in lines_by_id.items()
    )
    compaction.restore_archive(table(spark, "archive_lines", rows), str(tmp_path))

    records = (
        read_day_records(spark, str(tmp_path))
        .select("readable", "ticker", get("version", 1))
        .collect()
    )
    assert records == [
        (True, "EARLIER", 3),
        (False, None, None),
        (True, None, None),
        (True, "LATER", 7),
    ]


def test_restore_preserves_folder_names_and_prevents_path_traversal(spark, tmp_path):
    folder_names = sorted(
        ["../../outside", "..../../..", "", "2024/02/30", "2024/8/5", "_été"]
    )
    rows = (
        {"line_id": line_id, "folder": name, "line_text": "{}"}
        for line_id, name in enumerate(folder_names)
    )
    compaction.restore_archive(
        table(spark, "archive_lines", rows), f"{tmp_path}/inner/store"
    )

    assert [path.startswith("inner/store/") for path in read_data_files(tmp_path)] == [
        True
    ] * len(folder_names)
    assert (
        collect_column(
            read_day_records(spark, f"{tmp_path}/inner/store"), "folder", "folder"
        )
        == folder_names
    )
