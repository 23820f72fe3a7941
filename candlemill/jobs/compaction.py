"""Compaction of each day's small lake files into a single JSON Lines file in the compacted store.

One Spark job compacts any number of days. Each day is fully overwritten, so compaction is idempotent.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnull,
    left,
    length,
    lit,
    replace,
    rtrim,
    to_json,
    when,
)

from candlemill.functions.json_records import to_record
from candlemill.functions.times import date_to_folder, folder_to_date
from candlemill.schemas import MIN_VERSION, STORED_RECORD
from candlemill.sources.day_folders import (
    RESTORED_FILE,
    has_restored_days,
    extract_lake_sequence,
    read_compacted_lines,
    read_day_lines,
    read_restored_lines,
    list_retired_folders,
    write_day_lines,
)
from candlemill.sources.lake import (
    list_input_folders,
    read_lake,
    read_lake_days,
    read_lake_range,
    read_retired_files,
)
from candlemill.workspace import checkpoint_dataframe

logger = logging.getLogger(__name__)


def to_store_lines(lake_rows: DataFrame) -> DataFrame:
    """Serialize lake rows with a non-null date to the store's ``folder``, ``sequence`` and ``line_text`` columns."""
    bar_date = col("bar_date")
    line_text = to_json(to_record(STORED_RECORD))
    dated_rows = lake_rows.where(bar_date.isNotNull()).withColumnRenamed(
        "message_id", "sequence"
    )
    return dated_rows.select(
        date_to_folder(bar_date).alias("folder"),
        "sequence",
        line_text.alias("line_text"),
    )


def collect_day_folders(lines: DataFrame) -> list[str]:
    """Collect the sorted, distinct day folders of lake lines. The result is bounded by the number of calendar days."""
    return sorted(row.folder for row in lines.select("folder").distinct().collect())


def folders_to_dates(folders: Iterable[str]) -> list[date]:
    return [date.fromisoformat(folder.replace("/", "-")) for folder in folders]


def compact(
    lake_rows: DataFrame, store_path: str, folders: Sequence[str] | None = None
) -> list[date]:
    """Overwrite the store's file for each day in ``lake_rows``, omitting null fields, and return those days.

    Lines restored from an archive and bars retired from the lake are preserved in each day's file. Pass the rows'
    day ``folders``, if known, to avoid the extra scans needed to find them.
    """
    spark = lake_rows.sparkSession
    lines = to_store_lines(lake_rows)
    if not folders and lines.isEmpty():
        return []
    retired_folders = list_retired_folders(spark, store_path)
    if retired_folders or has_restored_days(spark, store_path):
        folders = folders or collect_day_folders(lines)
        late_folders = sorted(retired_folders.intersection(folders))
        existing_lines = read_compacted_lines(spark, store_path, late_folders)
        late_lines = lines.where(col("folder").isin(late_folders))
        lines = lines.unionByName(
            existing_lines.join(late_lines, ["folder", "sequence"], "left_anti")
        )
        lines = lines.unionByName(
            read_restored_lines(spark, store_path, folders), allowMissingColumns=True
        )
    days = folders_to_dates(write_day_lines(lines, store_path))
    logger.info("Compacted %d days into %s.", len(days), store_path)
    return days


def compact_days(
    spark: SparkSession, lake_path: str, store_path: str, days: Iterable[date]
) -> list[date]:
    """Compact the given days, reading only their partitions. Days without bars are skipped."""
    lake_rows = read_lake_days(spark, lake_path, days)
    return compact(lake_rows, store_path, list_input_folders(lake_rows))


def compact_range(
    spark: SparkSession,
    lake_path: str,
    store_path: str,
    first_day: date,
    last_day: date,
) -> list[date]:
    """Compact an inclusive date range without listing the files of other partitions."""
    lake_rows = read_lake_range(spark, lake_path, first_day, last_day)
    return compact(lake_rows, store_path, list_input_folders(lake_rows))


def landed_bars(
    spark: SparkSession, lake_path: str, since: date | None = None
) -> DataFrame:
    """Count the lake's ``landed_bars`` per ``bar_date``, including null dates, or only from ``since`` on if given."""
    lake_rows = (
        read_lake(spark, lake_path)
        if since is None
        else read_lake_range(spark, lake_path, since)
    )
    return lake_rows.groupBy("bar_date").agg(count("*").alias("landed_bars"))


def retired_bars(spark: SparkSession, lake_path: str) -> DataFrame:
    """Count ``retired_bars``, the bars purged from the lake, per ``bar_date``."""
    return (
        read_retired_files(spark, lake_path)
        .groupBy("bar_date")
        .agg(F.sum("bars").alias("retired_bars"))
    )


def compacted_bars(spark: SparkSession, store_path: str) -> DataFrame:
    """Count the store's ``compacted_bars`` per ``bar_date``: lines from the lake, excluding restored archive lines."""
    is_from_lake = extract_lake_sequence(col("line_text")).isNotNull()
    counts = (
        read_day_lines(spark, store_path)
        .groupBy("folder")
        .agg(count_if(is_from_lake).alias("compacted_bars"))
    )
    return counts.select(
        folder_to_date(col("folder")).alias("bar_date"), "compacted_bars"
    )


def recompact_stale_days(
    spark: SparkSession, lake_path: str, store_path: str, since: date | None = None
) -> DataFrame:
    """Compact the days that have more bars in the lake than in the store, leaving other days' files untouched.

    Returns every lake day with its ``pending_bars`` count before the repair. Bars are only removed from the lake by
    being retired, so equal counts imply equal content. Files for days no longer in the lake, or earlier than
    ``since``, are not read. A day missing from the store is always stale, so its bars are counted lazily when the
    result is evaluated; evaluate it before deleting retired files.
    """
    folder = date_to_folder(col("bar_date"))
    landed_counts = landed_bars(spark, lake_path, since)
    lake_folders = list_input_folders(landed_counts)
    compacted_counts = checkpoint_dataframe(
        compacted_bars(spark, store_path).where(folder.isin(lake_folders))
    )
    compacted_folders = [name for (name,) in compacted_counts.select(folder).collect()]
    uncompacted_folders = sorted(set(lake_folders).difference(compacted_folders))

    counts = (
        landed_counts.join(retired_bars(spark, lake_path), "bar_date", "left")
        .join(compacted_counts, "bar_date", "left")
        .fillna(0)
    )
    pending_bars = (
        col("landed_bars") + col("retired_bars") - col("compacted_bars")
    ).alias("pending_bars")
    backlog = counts.select("bar_date", pending_bars)
    checkpointed_backlog = checkpoint_dataframe(
        backlog.where(folder.isin(compacted_folders))
    )
    stale_days = [
        row.bar_date
        for row in checkpointed_backlog.where(col("pending_bars") > 0).collect()
    ]
    compact_days(
        spark, lake_path, store_path, stale_days + folders_to_dates(uncompacted_folders)
    )
    return checkpointed_backlog.unionByName(
        backlog.where(folder.isin(uncompacted_folders))
    )


def build_repair_report(
    backlog: DataFrame, last_commands: DataFrame, store_path: str
) -> DataFrame:
    """Add each day's status and current ``compacted_bars`` count to the result of :func:`recompact_stale_days`.

    A day's ``status`` is ``never`` if no command targeted it, ``stale`` if bars arrived after its ``last_command_at``,
    and ``fresh`` otherwise.
    """
    status = (
        when(isnull("last_command_at"), "never")
        .when(col("pending_bars") > 0, "stale")
        .otherwise("fresh")
    )
    repaired = backlog.join(
        compacted_bars(backlog.sparkSession, store_path), "bar_date", "left"
    )
    report = repaired.join(last_commands, "bar_date", "left")
    return report.select(
        "bar_date",
        "last_command_at",
        "pending_bars",
        status.alias("status"),
        "compacted_bars",
    )


def restore_archive(archive_lines: DataFrame, store_path: str) -> list[str]:
    """Restore archived day files, given as rows of ``line_id``, ``folder`` and ``line_text``, to the store.

    Each record gets a ``Version`` from its line ID, lower than any message's. Malformed lines are restored as is.
    For days retired from the lake, the compacted bars are preserved in a single file with the restored lines.
    """
    spark = archive_lines.sparkSession
    lines = archive_lines.select(
        "folder",
        col("line_id").alias("sequence"),
        replace("line_text", lit("\n"), lit("\t")).alias("line_text"),
    )
    versioned_lines = lines.withColumn(
        "line_text", _with_version_field(col("line_text"))
    )
    folders = write_day_lines(versioned_lines, store_path, RESTORED_FILE)
    if retired_folders := sorted(
        list_retired_folders(spark, store_path).intersection(folders)
    ):
        compacted = read_compacted_lines(spark, store_path, retired_folders)
        restored = read_restored_lines(spark, store_path, retired_folders)
        write_day_lines(
            compacted.unionByName(restored, allowMissingColumns=True), store_path
        )
    return folders


def _with_version_field(line: Column) -> Column:
    """Append ``Version`` as the last field if the line ends like a non-empty JSON object."""
    field_name, _ = STORED_RECORD["version"]
    trimmed = rtrim(line, lit(" \t\r"))
    prefix = left(trimmed, length(trimmed) - 1)
    versioned = concat(
        prefix,
        lit(f',"{field_name}":[{MIN_VERSION},'),
        col("sequence").cast("string"),
        lit("]}"),
    )
    return when(trimmed.endswith("}") & line.contains(":"), versioned).otherwise(line)
