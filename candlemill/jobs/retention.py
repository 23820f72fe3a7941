"""Retention: retire expired days from the lake after verifying that the compacted store contains all their bars.

Retiring a file is a soft delete: it is added to a list of files that lake readers skip. No job reopens a listed file,
so it can be physically deleted at any time; :func:`candlemill.sources.lake.read_retired_files` returns the list.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from candlemill.jobs.compaction import (
    to_store_lines,
    folders_to_dates,
    collect_day_folders,
)
from candlemill.sources.day_folders import mark_retired, read_compacted_lines
from candlemill.sources.lake import list_input_folders, read_lake_range, retire_files

logger = logging.getLogger(__name__)


def purge_expired_days(
    spark: SparkSession, lake: str, store: str, first_kept_day: date
) -> list[date]:
    """Retire the days before ``first_kept_day`` from the lake, and return the days retired by this run.

    A day is retained in full if any bar is missing or differs in its compacted file. Rows with no date are always kept.
    Late-arriving bars for a retired day are added to its file by the next compaction, and can then be retired too.
    The job can run concurrently with ingestion, and an interrupted run is safe to retry.
    """
    expired_rows = read_lake_range(
        spark, lake, date.min, first_kept_day - timedelta(days=1)
    )
    lake_hashes = _with_line_hashes(to_store_lines(expired_rows))
    folders = list_input_folders(expired_rows)
    store_hashes = _with_line_hashes(read_compacted_lines(spark, store, folders))
    if incomplete_folders := collect_day_folders(
        lake_hashes.join(store_hashes, lake_hashes.columns, "left_anti")
    ):
        logger.warning(
            "These days stay in the lake until they are compacted again: %s.",
            ", ".join(incomplete_folders),
        )

    complete_folders = sorted(set(folders).difference(incomplete_folders))
    if retired_days := folders_to_dates(complete_folders):
        # Mark the store first. Otherwise a compaction between these steps would rebuild a day from its late bars alone.
        mark_retired(spark, store, complete_folders)
        retire_files(expired_rows.where(col("bar_date").isin(retired_days)), lake)
    logger.info("Retired %d days from %s.", len(retired_days), lake)
    return retired_days


def _with_line_hashes(lines: DataFrame) -> DataFrame:
    """Replace each line's text with its hash, so lines can be compared without shuffling the text."""
    return lines.select("folder", "sequence", xxhash64("line_text").alias("digest"))
