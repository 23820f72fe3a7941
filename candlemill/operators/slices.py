"""Skew-resistant ordered windows for series that are too large for one task.

A window partitioned by ticker sends all of a ticker's rows to one task, and one ticker can hold a third of a feed.
:class:`Slices` samples the rows to detect skewed series and range-partitions them into slices of roughly equal size,
regardless of their distribution over time. Windows then run per slice, using aggregates or trailing rows from other
slices as needed. Sampling affects only the slice boundaries, never the results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlemill.functions.running import RunningAggregate
from candlemill.session import get_shuffle_parallelism

MIN_ROWS_PER_SLICE = 100_000

# Beyond this many slices, the slice size grows instead. This bounds the size of the sample, the cut points and the
# per-slice aggregates, which are the only data collected or broadcast here.
MAX_SLICES = 50_000

_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slices:
    """Range boundaries for splitting the skewed series of a table into slices.

    Series are identified by ``keys`` and sorted by ``order``, whose columns must not be null. ``cuts`` has one row
    per skewed series with its sorted ``cut_points``; it is None if no series needs splitting.
    """

    keys: list[str]
    order: list[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_slice: int | None = None,
    ) -> "Slices":
        """Compute slice boundaries by sampling ``df``.

        ``df`` is scanned twice, so pass the cheapest DataFrame with a representative distribution.
        Without ``rows_per_slice``, only series that exceed the average row count per task are split.
        """
        keys, order = list(keys), list(order)
        row_count = df.count()
        slice_size = max(rows_per_slice or MIN_ROWS_PER_SLICE, row_count // MAX_SLICES)
        skew_threshold = (
            slice_size
            if rows_per_slice
            else max(slice_size, row_count // get_shuffle_parallelism(df.sparkSession))
        )
        if row_count <= skew_threshold:
            return cls(keys, order)

        step = min(_SAMPLES_PER_SLICE, slice_size)
        grouped_sample = (
            df.sample(step / slice_size, seed=0)
            .dropna(subset=order)
            .groupBy(_series_id(keys))
        )
        positions_df = grouped_sample.agg(
            sort_array(collect_list(struct(*order))).alias("positions")
        )
        cut_points = F.filter(
            "positions", lambda _, rank: (rank > 0) & (rank % step == 0)
        )
        skewed_df = positions_df.where(
            size("positions") > step * skew_threshold / slice_size
        )
        cuts_df = skewed_df.select(
            "series_id", array_distinct(cut_points).alias("cut_points")
        )
        # Materialize the cut points on the driver so that a retried task assigns its rows to the same slices.
        cuts_table = cuts_df.toArrow()
        if not cuts_table.num_rows:
            return cls(keys, order)
        max_cuts = max(len(points) for points in cuts_table["cut_points"])
        return cls(
            keys,
            order,
            df.sparkSession.createDataFrame(cuts_table, cuts_df.schema),
            max_cuts,
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based ``slice`` index, its series' ``last_slice``, and an ``on_cut`` boundary flag."""
        if self.cuts is None:
            return df.withColumns(
                {"slice": lit(0), "last_slice": lit(0), "on_cut": lit(False)}
            )
        df = df.select("*", _series_id(self.keys)).join(
            broadcast(self.cuts), "series_id", "left"
        )
        df = df.withColumns(
            {"slice": lit(0), "last_slice": coalesce(array_size("cut_points"), lit(0))}
        )
        slice_index = col("slice")
        sort_key = struct(*self.order)
        # Unrolled binary search: the slice index is the number of cut points at or before the row's sort key.
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe_index = slice_index + 2**bit
            is_at_or_after_cut = get("cut_points", probe_index - 1) <= sort_key
            df = df.withColumn(
                "slice", when(is_at_or_after_cut, probe_index).otherwise(slice_index)
            )
        on_cut = (slice_index > 0) & (get("cut_points", slice_index - 1) == sort_key)
        return df.withColumn("on_cut", on_cut).drop("series_id", "cut_points")

    def running(self, df: DataFrame, aggs: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add running aggregates over each full series. As in a RANGE frame, rows with equal sort keys are peers.

        A hot sort key always becomes a cut point. Rows on a cut point form a separate segment (``piece``) that needs
        no window: they all get the same aggregate values, so they can be salted across tasks.
        """
        if self.cuts is None:
            return self._running_within(df, self.keys, aggs)

        on_cut = col("on_cut")
        segment_keys = [*self.keys, "piece"]
        segments_df = self.numbered(df).withColumn(
            "piece", 2 * col("slice") - on_cut.cast("int")
        )
        carry_df = self._carried_totals(segments_df.where(col("last_slice") > 0), aggs)
        salted_df = segments_df.withColumn("salt", when(on_cut, F.hash(*df.columns)))
        join_condition = [
            col(name).eqNullSafe(col(f"carried_{name}")) for name in segment_keys
        ]
        partial_df = self._running_within(salted_df, [*segment_keys, "salt"], aggs)

        def merge_partials(name: str) -> Column:
            return (
                aggs[name]
                .merge(col(f"carried_{name}"), when(~on_cut, col(name)))
                .alias(name)
            )

        return partial_df.join(broadcast(carry_df), join_condition, "left").select(
            *df.columns, *map(merge_partials, aggs)
        )

    def looking_back(
        self,
        df: DataFrame,
        lookback: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``compute(df, window)``, which adds columns that depend on at most ``lookback`` preceding rows.

        Sort keys must be unique within each series.
        """
        if self.cuts is None:
            return compute(df, Window.partitionBy(*self.keys).orderBy(*self.order))

        sliced_df = self.numbered(df).drop("on_cut")
        padded_df = sliced_df.withColumn("borrowed", lit(False)).unionByName(
            self._lent_rows(sliced_df, lookback).withColumn("borrowed", lit(True))
        )
        result_df = compute(
            padded_df.drop("last_slice"),
            Window.partitionBy(*self.keys, "slice").orderBy(*self.order),
        )
        return result_df.where(~col("borrowed")).drop("slice", "borrowed")

    def _lent_rows(self, sliced_df: DataFrame, lookback: int) -> DataFrame:
        """Replicate each slice's trailing rows to every later slice that starts within ``lookback`` rows of them."""
        desc_window = Window.partitionBy(*self.keys, "slice").orderBy(
            *map(desc, self.order)
        )
        source_df = sliced_df.where(col("slice") < col("last_slice"))
        overlap_df = source_df.withColumn(
            "from_end", row_number().over(desc_window)
        ).where(col("from_end") <= lookback)
        last_target_slice = lead("slice", lookback).over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        overlap_df = overlap_df.withColumn(
            "reach", coalesce(last_target_slice, "last_slice")
        )
        return overlap_df.withColumn(
            "slice", explode(sequence(col("slice") + 1, "reach"))
        ).select(*sliced_df.columns)

    def _running_within(
        self,
        df: DataFrame,
        partition_keys: Sequence[str],
        aggs: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: agg.over(_directional_window(partition_keys, self.order, agg))
                for name, agg in aggs.items()
            }
        )

    def _carried_totals(
        self, segments_df: DataFrame, aggs: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate each segment's predecessors in each aggregate's direction. A cut-point segment includes itself."""
        segment_keys = [*self.keys, "piece"]
        windows = {
            name: _directional_window(self.keys, ["piece"], agg)
            for name, agg in aggs.items()
        }
        partial_df = segments_df.groupBy(*segment_keys, "on_cut").agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        cumulative_df = partial_df.withColumns(
            {name: agg.pooled(col(name), windows[name]) for name, agg in aggs.items()}
        )

        def get_carry(name: str) -> Column:
            previous = lag(name).over(windows[name])
            return (
                when(col("on_cut"), col(name))
                .otherwise(previous)
                .alias(f"carried_{name}")
            )

        return cumulative_df.select(
            *(col(name).alias(f"carried_{name}") for name in segment_keys),
            *map(get_carry, aggs),
        )


def _series_id(keys: Sequence[str]) -> Column:
    """Hash the keys into a series ID. Collisions are harmless because any cut points are valid for any series."""
    return xxhash64(*keys).alias("series_id")


def _directional_window(
    partition_keys: Sequence[str], order: Sequence[str], agg: RunningAggregate
) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy(
        *map(desc if agg.backward else asc, order)
    )
