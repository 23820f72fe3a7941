"""Track bar revisions across fetches."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from candlemill.functions.numbers import has_multiple_values
from candlemill.functions.running import RunningSum
from candlemill.operators.slices import Slices
from candlemill.operators.versions import drop_null_keys, with_finite_numbers
from candlemill.schemas import BAR_VALUE_COLUMNS, CANDLE_COLUMNS, DAILY_KEY, MINUTE_KEY
from candlemill.workspace import checkpoint_dataframe


def deduplicate_minute_polls(polls: DataFrame) -> DataFrame:
    """Return the latest version of each minute bar, with a ``copies`` count and whether it was ever ``revised``."""

    def has_changed(name: str) -> Column:
        return (count(name) > 0) & (
            (count(name) < count("*")) | has_multiple_values(name)
        )

    records = with_finite_numbers(drop_null_keys(polls, MINUTE_KEY)).select(
        *MINUTE_KEY, "record_id", *CANDLE_COLUMNS
    )
    return (
        records.distinct()
        .groupBy(*MINUTE_KEY)
        .agg(
            F.max("record_id").alias("record_id"),
            *(max_by(name, "record_id").alias(name) for name in CANDLE_COLUMNS),
            count("*").alias("copies"),
            reduce(or_, map(has_changed, CANDLE_COLUMNS)).alias("revised"),
        )
    )


def revision_history(
    records: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each daily bar, with ``valid_from`` and ``valid_to`` for every version.

    A record starts a new version if it differs from the previous record, even if it reverts to earlier values.
    The number of fetches per bar is unbounded, so the window partitions are split into slices.
    """
    valid_records = drop_null_keys(records, DAILY_KEY)
    slices = Slices.measure(records, DAILY_KEY, ["record_id"], rows_per_slice)

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        values = struct(*BAR_VALUE_COLUMNS)
        return df.withColumn("is_change", ~values.eqNullSafe(lag(values).over(window)))

    flagged = slices.looking_back(
        with_finite_numbers(valid_records).distinct(), 1, flag_changes
    )
    flagged = flagged.select(
        *DAILY_KEY, "record_id", "close_price", "volume", "fetched_at", "is_change"
    )
    if slices.cuts is not None:
        # Each sliced step scans its input twice, so without a checkpoint two steps would scan the records four times.
        flagged = checkpoint_dataframe(flagged)
    versioned = slices.running(
        flagged, {"own_revision": RunningSum(col("is_change").cast("int"))}
    )

    # The record that opens a version also closes the previous one, so include it in both groups.
    row_revision = col("own_revision").cast("int")
    revision = col("revision")
    affected_revisions = when(
        col("is_change") & (row_revision > 1), array(row_revision - 1, row_revision)
    ).otherwise(array(row_revision))
    revision_record_id = when(revision == row_revision, col("record_id"))
    return (
        versioned.withColumn("revision", explode(affected_revisions))
        .groupBy(*DAILY_KEY, "revision")
        .agg(
            F.min(revision_record_id).alias("record_id"),
            min_by("close_price", revision_record_id).alias("close_price"),
            min_by("volume", revision_record_id).alias("volume"),
            min_by("fetched_at", revision_record_id).alias("valid_from"),
            F.max(when(revision < row_revision, col("fetched_at"))).alias("valid_to"),
            count(revision_record_id).alias("fetches"),
        )
    )
