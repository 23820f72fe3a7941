"""The data lake: one Parquet row per bar message, partitioned by the bar's year, month and day."""

import re
from collections.abc import Callable, Iterable
from datetime import date
from itertools import count, takewhile
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get_json_object,
    input_file_name,
    isnotnull,
    substring_index,
)

from candlemill.functions.times import format_date
from candlemill.schemas import BAR_VALUE_COLUMNS, VERSION_TYPE
from candlemill.sources.filesystem import (
    FileSystem,
    glob_literal,
    create_empty_df,
    read_parquet_or_empty,
)

LAKE_PARTITION_COLUMNS = ("year", "month", "day")
LAKE_SCHEMA = ", ".join(
    [
        f"message_id bigint, version {VERSION_TYPE}, sent_at timestamp_ntz",
        "ticker string, date_text string, time_text string",
        *(f"{column} double" for column in BAR_VALUE_COLUMNS),
        *(f"{column} string" for column in LAKE_PARTITION_COLUMNS),
    ]
)

_NULL_PARTITION_PREFIX = "year=__HIVE_DEFAULT_PARTITION__/"
_DATED_FILE_PATTERN = re.compile(
    r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/[^/]+$"
)

# The streaming sink owns the commit log, so files retired by retention are tracked in a separate table.
_RETIRED_FILES_PATH = "_retention/files"


def to_lake_rows(parsed_messages: DataFrame) -> DataFrame:
    """Project parsed bar messages to the lake schema. Partition values are zero-padded, or all null if undated."""
    date_str = format_date(col("bar_date"))
    return parsed_messages.select(
        "message_id",
        "version",
        "sent_at",
        "ticker",
        "date_text",
        "time_text",
        *BAR_VALUE_COLUMNS,
        date_str.substr(1, 4).alias("year"),
        date_str.substr(6, 2).alias("month"),
        date_str.substr(9, 2).alias("day"),
    )


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read the lake's committed rows, deriving ``bar_date`` from the partition columns.

    Reading from the root uses the streaming sink's commit log, which excludes files from uncommitted batches; reading
    a partition directory directly would include them. Retired files are excluded. Filters on ``bar_date`` prune
    partitions.
    """
    if FileSystem(spark, lake).exists(f"{lake}/{_RETIRED_FILES_PATH}"):
        return _read_committed(spark, lake, isnotnull)
    return _with_bar_date(read_parquet_or_empty(spark, lake, LAKE_SCHEMA))


def count_undated_messages(spark: SparkSession, lake: str) -> int:
    """Count all messages ever ingested without a date. Only the null partition is scanned."""
    return _read_committed(
        spark, lake, lambda partition: partition.startswith(_NULL_PARTITION_PREFIX)
    ).count()


def read_lake_days(spark: SparkSession, lake: str, days: Iterable[date]) -> DataFrame:
    """Read the committed rows for the given days, ignoring missing partitions."""
    return _read_committed(
        spark,
        lake,
        lambda partition: partition.isin([_partition_path(day) for day in days]),
    )


def read_lake_range(
    spark: SparkSession, lake: str, first_day: date, last_day: date = date.max
) -> DataFrame:
    """Read the committed rows for an inclusive date range."""
    return _read_committed(
        spark,
        lake,
        lambda partition: partition.between(
            _partition_path(first_day), _partition_path(last_day)
        ),
    )


def read_lake_day(spark: SparkSession, lake: str, day: date) -> DataFrame:
    """Read the committed rows for one day. The result is empty if the partition is missing."""
    return read_lake_days(spark, lake, [day])


def list_input_folders(lake_df: DataFrame) -> list[str]:
    """Return the sorted partition dates of the DataFrame's input files as ``yyyy/MM/dd``, ignoring any filters.

    No files need to be opened, because ingestion only creates a file in a partition when it has rows to write.
    """
    matches = filter(None, map(_DATED_FILE_PATTERN.search, lake_df.inputFiles()))
    return sorted({"/".join(match.groups()) for match in matches})


def read_retired_files(spark: SparkSession, lake: str) -> DataFrame:
    """Return each retired file's lake-relative path (``file``), ``bar_date`` and row count (``bars``)."""
    retired_df = read_parquet_or_empty(
        spark,
        f"{lake}/{_RETIRED_FILES_PATH}",
        "file string, bar_date date, bars bigint",
    )
    return retired_df.distinct()


def retire_files(whole_days: DataFrame, lake: str) -> None:
    """Exclude these rows' source files from future reads. Files ingested after the rows were read are unaffected."""
    files_df = whole_days.select(
        substring_index(input_file_name(), "/", -4).alias("file"), "bar_date"
    )
    counts_df = files_df.groupBy("file", "bar_date").agg(F.count("*").alias("bars"))
    counts_df.write.mode("append").parquet(f"{lake}/{_RETIRED_FILES_PATH}")


def _partition_path(day: date) -> str:
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def _read_committed(
    spark: SparkSession, lake: str, partition_filter: Callable[[Column], Column]
) -> DataFrame:
    """Read the committed rows from partitions whose path satisfies ``partition_filter``.

    The commit log lists every file ever ingested. It is filtered on the executors so that the driver only collects
    and lists the non-retired files in the selected partitions.
    """
    fs = FileSystem(spark, lake)
    relative_path = substring_index(get_json_object("value", "$.path"), "/", -4)
    log_df = fs.read_lines(_current_log_files(fs, lake))
    selected_df = log_df.where(
        partition_filter(substring_index(relative_path, "/", 3))
    ).select(relative_path.alias("file"))
    active_files = selected_df.join(
        read_retired_files(spark, lake), "file", "left_anti"
    ).collect()
    if not active_files:
        return _with_bar_date(create_empty_df(spark, LAKE_SCHEMA))
    paths = (glob_literal(f"{lake}/{name}") for (name,) in active_files)
    return _with_bar_date(
        spark.read.schema(LAKE_SCHEMA).option("basePath", lake).parquet(*paths)
    )


def _with_bar_date(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bar_date", concat_ws("-", *LAKE_PARTITION_COLUMNS).try_cast("date")
    )


def _current_log_files(fs: FileSystem, lake: str) -> list[str]:
    """Return the latest compacted commit log file, if any, and the batch log files after it.

    The file sink writes one log file per batch ID and periodically compacts all batches into ``<batch_id>.compact``.
    """
    log_dir = f"{lake}/_spark_metadata"
    compact_id = max(
        (
            int(PurePosixPath(path).stem)
            for path in fs.matching(log_dir, "[0-9]*.compact")
        ),
        default=-1,
    )
    batch_logs = takewhile(
        fs.exists, (f"{log_dir}/{batch_id}" for batch_id in count(compact_id + 1))
    )
    return [
        *([f"{log_dir}/{compact_id}.compact"] if compact_id >= 0 else []),
        *batch_logs,
    ]
