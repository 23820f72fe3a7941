"""Append-only, merge-on-read Parquet tables, where the cost of a load scales with the rows it changes.

Each write adds a numbered segment directory to every period partition it touches: ``<table>/<period>/<first>-<last>``.
Readers keep the row with the highest write number for each key. Nothing is overwritten, so a job can fail at any point
without losing stored rows. Once a period accumulates enough similarly sized segments, they are compacted into one and
the originals are retired.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    split_part,
    substring_index,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.functions.times import MICROS_PER_SECOND, epoch_micros
from candlemill.operators.lookups import look_up
from candlemill.operators.versions import latest_versions
from candlemill.sources.filesystem import FileSystem, create_empty_df
from candlemill.workspace import cached

WRITES_PER_MERGE = 8

_TICKER_SLOTS = 1 << 14


class ReadFilter(NamedTuple):
    """The periods, slots and writes to read from a table. ``None`` means no restriction.

    ``after`` takes an earlier result of :meth:`StoredTable.last_writes` and selects the segments added since then.
    These contain every row written since, plus any older rows that were compacted into them.
    """

    periods: Sequence[str] | None = None
    slots: Sequence[int] | None = None
    after: Mapping[str, int] | None = None


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: rows are partitioned by ``period`` and sorted by ``slot``. Neither may be null.

    Parquet statistics let readers skip unneeded slots. Both expressions have low cardinality regardless of table
    size, so a load's distinct values can be collected into a filter.
    """

    period: Column
    slot: Column

    @classmethod
    def by_minute(cls, time_col: str, unit: str = "day") -> "Layout":
        return cls(
            _period_start(time_col, unit),
            floor(epoch_micros(col(time_col)) / (60 * MICROS_PER_SECOND)),
        )

    @classmethod
    def by_ticker(cls, time_col: str | None = None, unit: str = "month") -> "Layout":
        """Assign slots by ticker hash. Without ``time_col``, all rows share a single period."""
        period = lit("all") if time_col is None else _period_start(time_col, unit)
        return cls(period, pmod(xxhash64("ticker"), lit(_TICKER_SLOTS)))


def _period_start(time_col: str, unit: str) -> Column:
    """Truncate ``time_col`` to the start of its ``day``, ``week`` or ``month``, as a date string."""
    day = col(time_col).cast("date")
    return (day if unit == "day" else trunc(day, unit)).cast("string")


@dataclass(frozen=True)
class StoredTable:
    """A table whose ``layout`` must be determined by its ``keys``. Concurrent writers are not supported.

    A table without keys is an append-only log and is not deduplicated on read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    layout: Layout

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def periods(self) -> list[str]:
        """Return the non-empty periods in sorted order."""
        fs = FileSystem(self.spark, self.path)
        return fs.names_in(self.path) if fs.exists(self.path) else []

    def last_writes(self) -> dict[str, int]:
        """Return the latest write number for each period."""
        fs = FileSystem(self.spark, self.path)
        return {
            period: _write_range(segments[-1])[1]
            for period in self.periods()
            if (segments := self._writes(fs, period))
        }

    def places_of(self, df: DataFrame) -> ReadFilter:
        """Return a filter covering the periods and slots of the rows in ``df``."""
        return ReadFilter(
            *df.agg(
                collect_set(self.layout.period), collect_set(self.layout.slot)
            ).first()
        )

    def read(self, *places: ReadFilter, series_key: str | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``places``. The result is empty before the first write.

        Callers that go on to apply windows partitioned by one of the keys can pass it as ``series_key``. Deduplication
        then shares the shuffle and sort of those windows, avoiding an extra shuffle.
        """
        return self._read(
            [
                (self._folders_at(read_filter), read_filter.slots)
                for read_filter in places or [ReadFilter()]
            ],
            series_key,
        )

    def matching(
        self, df: DataFrame, on: Sequence[str], places: ReadFilter | None = None
    ) -> DataFrame:
        """Semi-join the table with ``df`` using the join keys ``on``. Passing ``places`` saves a scan of ``df``."""
        return look_up(
            self.read(places or self.places_of(df)),
            df.select(*on).distinct(),
            on,
            "left_semi",
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table."""
        with cached(df):
            self.upsert(
                df.join(self.read(self.places_of(df)), list(self.keys), "left_anti")
            )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, compacting segments as needed. Keys must be unique within ``df``."""
        fs = FileSystem(self.spark, self.path)
        periods = self._write(fs, df, {})
        to_compact = {
            period: segments
            for period in periods
            if (segments := self._due_for_merging(fs, period))
        }
        if to_compact:
            segment_names = {
                period: f"{_write_range(segments[0])[0]}-{_write_range(segments[-1])[1]}"
                for period, segments in to_compact.items()
            }
            source_segments = [
                segment for segments in to_compact.values() for segment in segments
            ]
            self._write(fs, self._read([(source_segments, None)]), segment_names)
            fs.set_aside(self.path, source_segments)

    def _folders_at(self, places: ReadFilter) -> list[str]:
        fs = FileSystem(self.spark, self.path)
        after = places.after or {}
        periods = self.periods() if places.periods is None else places.periods
        return [
            segment
            for period in periods
            for segment in self._writes(fs, period, after.get(period, -1))
        ]

    def _writes(self, fs: FileSystem, period: str, after: int = -1) -> list[str]:
        """List a period's segments, oldest first, skipping any already superseded by an interrupted compaction."""
        period_dir = f"{self.path}/{period}"
        spans = (
            sorted(map(_write_range, fs.names_in(period_dir)))
            if fs.exists(period_dir)
            else []
        )
        active_spans = (
            span
            for span in spans
            if not any(
                other != span and other[0] <= span[0] and span[1] <= other[1]
                for other in spans
            )
        )
        return [
            f"{period_dir}/{first}-{last}"
            for first, last in active_spans
            if last > after
        ]

    def _due_for_merging(self, fs: FileSystem, period: str) -> list[str]:
        """Select the newest segments for compaction, or none if too few qualify.

        Selection stops at the first segment much larger than all newer ones combined, which limits write amplification.
        """
        segments = self._writes(fs, period)
        candidates = []
        total_size = 0
        if len(segments) >= WRITES_PER_MERGE:
            for segment in reversed(segments):
                size = fs.size_of(segment)
                if candidates and size > 1.5 * total_size:
                    break
                candidates = [segment, *candidates]
                total_size = total_size + size
        return candidates if len(candidates) >= WRITES_PER_MERGE else []

    def _read(
        self,
        scans: list[tuple[list[str], Sequence[int] | None]],
        series_key: str | None = None,
    ) -> DataFrame:
        """Read the latest row for each key from ``scans``, a list of (segment paths, slots to read) pairs."""
        scans = [
            (segments, slots) for segments, slots in scans if segments and slots != []
        ]
        if not scans:
            return create_empty_df(self.spark, self.schema)
        write_number = substring_index(
            split_part("_metadata.file_path", lit("/"), lit(-2)), "-", -1
        )
        versioned_dfs = (
            self._scan(*scan).select(
                *self.columns, write_number.cast("long").alias("write")
            )
            for scan in scans
        )
        df = reduce(DataFrame.unionByName, versioned_dfs)
        segments_per_period = Counter(
            segment.rpartition("/")[0] for segments, _ in scans for segment in segments
        )
        if self.keys and max(segments_per_period.values()) > 1:
            if series_key is None:
                df = latest_versions(df, self.keys, ["write"])
            else:
                write_rank = row_number().over(
                    Window.partitionBy(*self.keys).orderBy(desc("write"))
                )
                df = (
                    df.repartition(series_key)
                    .withColumn("write_age", write_rank)
                    .where(col("write_age") == 1)
                )
        return df.select(*self.columns)

    def _scan(self, segments: list[str], slots: Sequence[int] | None) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, stored_slot bigint").parquet(
            *segments
        )
        return (
            df
            if slots is None
            else df.where(f"stored_slot IN ({', '.join(map(str, slots))})")
        )

    def _write(
        self, fs: FileSystem, df: DataFrame, segment_names: dict[str, str]
    ) -> list[str]:
        """Write one segment per period in ``df`` and return the periods written.

        Segments are named from ``segment_names``, defaulting to the next write number. Rebalancing writes a small
        period as one file and splits a large one across many tasks.
        """
        layout_df = df.select(
            *self.columns,
            self.layout.period.alias("period"),
            self.layout.slot.alias("stored_slot"),
        )
        sorted_df = layout_df.hint("rebalance", "period").sortWithinPartitions(
            "period", "stored_slot"
        )
        with fs.staging_folder(self.path) as staging_dir:
            sorted_df.write.partitionBy("period").parquet(staging_dir, mode="append")
            periods = [
                name.removeprefix("period=") for name in fs.names_in(staging_dir)
            ]
            for period in periods:
                write_number = max(
                    (
                        _write_range(segment)[1] + 1
                        for segment in self._writes(fs, period)
                    ),
                    default=0,
                )
                name = segment_names.get(period, f"{write_number}-{write_number}")
                fs.move(
                    f"{staging_dir}/period={period}", f"{self.path}/{period}/{name}"
                )
        return periods


def _write_range(folder: str) -> tuple[int, int]:
    """Parse the first and last write numbers from a segment's directory name."""
    first, last = folder.rpartition("/")[2].split("-")
    return int(first), int(last)
