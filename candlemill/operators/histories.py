"""Apply NumPy kernels to full daily histories, for recursive calculations that SQL window functions can't express.

Spark partitions and sorts the bars. Each task then stacks a few hundred histories into a panel and vectorizes each
time step across them, avoiding the overhead of one call per ticker. A daily history has at most one bar per calendar
day, so no single ticker can overload a task.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BARS_PER_PANEL = 100_000


class Panel:
    """Full ticker histories as 2D arrays: ``panel[column][t, i]`` is the value for the t-th bar of the i-th ticker.

    Values are doubles. Nulls become NaN, and shorter histories are padded with NaN at the end.
    """

    def __init__(self, bars: pa.Table) -> None:
        self.bars = bars
        self.starts = _find_history_offsets(bars)
        self.lengths = np.diff(self.starts, append=bars.num_rows)
        ticker_indices = np.repeat(np.arange(len(self.starts)), self.lengths)
        self.cells = (
            np.arange(bars.num_rows) - self.starts[ticker_indices],
            ticker_indices,
        )

    def __getitem__(self, column: str) -> np.ndarray:
        values = np.full((self.lengths.max(), len(self.lengths)), np.nan)
        values[self.cells] = self.bars[column].to_numpy()
        return values


Kernel = Callable[[Panel], Mapping[str, np.ndarray]]


def apply_kernel_per_bar(
    bars: DataFrame, columns: Sequence[str], kernel: Kernel, result_ddl: str
) -> DataFrame:
    """Return each bar's key and ``columns`` plus the ``result_ddl`` columns. ``kernel`` returns panel-shaped arrays."""
    histories = _partition_and_sort_by_ticker(bars, columns)
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for panel in iter_panels(batches):
            results, table = kernel(panel), panel.bars
            for field in arrow_schema:
                table = table.append_column(
                    field, _to_nullable_array(results[field.name][panel.cells], field)
                )
            yield from table.to_batches()

    return histories.mapInArrow(
        apply_kernel, StructType(histories.schema.fields + result_schema.fields)
    )


def apply_kernel_per_ticker(
    bars: DataFrame, columns: Sequence[str], kernel: Kernel, result_ddl: str
) -> DataFrame:
    """Return one row per ticker with the ``result_ddl`` columns. ``kernel`` returns one value per ticker for each."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for panel in iter_panels(batches):
            results = kernel(panel)
            table = panel.bars.select(["ticker"]).take(panel.starts)
            for field in arrow_schema:
                table = table.append_column(
                    field, _to_nullable_array(results[field.name], field)
                )
            yield from table.to_batches()

    return _partition_and_sort_by_ticker(bars, columns).mapInArrow(
        apply_kernel, f"ticker string, {result_ddl}"
    )


def iter_panels(
    batches: Iterable[pa.RecordBatch], size: int = BARS_PER_PANEL
) -> Iterator[Panel]:
    """Regroup batches sorted by ticker into panels of about ``size`` bars, without splitting a ticker's history."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= size:
            table = pa.Table.from_batches(buffer)
            last_offset = int(_find_history_offsets(table)[-1])
            if last_offset:
                yield from _split_into_panels(table.slice(0, last_offset), size)
                buffer = table.slice(last_offset).to_batches()
                buffered_rows = buffered_rows - last_offset
    if buffered_rows:
        yield from _split_into_panels(pa.Table.from_batches(buffer), size)


def _split_into_panels(bars: pa.Table, size: int) -> Iterator[Panel]:
    """Split bars into panels. Histories are padded to the longest one, so its length limits the tickers per panel."""
    offsets = _find_history_offsets(bars)
    max_length = np.diff(offsets, append=bars.num_rows).max()
    for start, end in pairwise(
        [*offsets[:: max(1, 2 * size // max_length)], bars.num_rows]
    ):
        yield Panel(bars.slice(start, end - start))


def _partition_and_sort_by_ticker(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        bars.select("ticker", "bar_date", *columns)
        .repartition("ticker")
        .sortWithinPartitions("ticker", "bar_date")
    )


def _find_history_offsets(bars: pa.Table) -> np.ndarray:
    tickers = bars["ticker"]
    ticker_changed = pc.not_equal(tickers[1:], tickers[:-1]).to_numpy()
    return np.concatenate([[0], np.flatnonzero(ticker_changed) + 1])


def _to_nullable_array(values: np.ndarray, field: pa.Field) -> pa.Array:
    return pa.array(values, from_pandas=True).cast(field.type)
