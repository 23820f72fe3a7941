"""Point-in-time summary reports as of each fetch date, excluding later corrections and late-arriving bars."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    posexplode,
    size,
    xxhash64,
)

from candlemill.operators.indicators import LOOKBACK_BARS, with_indicators
from candlemill.operators.versions import (
    drop_null_keys,
    latest_versions,
    with_finite_numbers,
)
from candlemill.schemas import DAILY_KEY
from candlemill.session import get_shuffle_parallelism
from candlemill.workspace import checkpoint_dataframe

_VALUES = ("close_price", "high_price", "low_price", "volume")
_STATISTICS = (
    "average_close_price",
    "highest_price",
    "lowest_price",
    "average_trade_volume",
    "total_trade_volume",
)
_REPORTS_AT_ONCE = 128
_MOST_LISTED_TICKERS = 10_000


def build_point_in_time_reports(records: DataFrame) -> DataFrame:
    """Build one report per ticker and fetch date (``report_date``) from the bars known as of that date.

    Each ticker's history is shuffled once rather than once per report. Skewed or heavily duplicated tickers are first
    deduplicated to one record per bar and fetch date, so the number of calendar days bounds the size of each group.
    """
    report_date = col("fetched_at").cast("date").alias("report_date")
    fetches = drop_null_keys(records, DAILY_KEY).select(
        *DAILY_KEY, report_date, "record_id", *_VALUES
    )
    needs_dedup = _needs_preaggregation(fetches)
    deduplicated = latest_versions(
        fetches.where(needs_dedup), [*DAILY_KEY, "report_date"], ["record_id"]
    )
    versions = with_finite_numbers(
        fetches.where(~needs_dedup).unionByName(deduplicated)
    )
    stats_ddl = ", ".join(f"{name} double" for name in _STATISTICS)
    reports = versions.groupBy("ticker").applyInArrow(
        _replay_versions,
        f"ticker string, report_date date, bars bigint, last_date date, {stats_ddl}, closes array<double>",
    )

    # Partition by ticker: its reports share most of their closes and compress well together. An explicit partition
    # count stops AQE from coalescing, since it can't predict that each report will be exploded into many rows.
    reports = reports.repartition(
        get_shuffle_parallelism(records.sparkSession), "ticker"
    )
    report_key = "ticker", "report_date"
    exploded = reports.select("*", posexplode("closes").alias("place", "close_price"))
    exploded = exploded.withColumn("is_last", col("place") == size("closes") - 1)
    latest = with_indicators(
        exploded, Window.partitionBy(*report_key).orderBy("place")
    ).where("is_last")
    bands = (
        col(f"bb_{band}").alias(f"bollinger_{band}")
        for band in ("middle", "upper", "lower")
    )
    return latest.select(
        *report_key,
        "bars",
        "last_date",
        *_STATISTICS,
        "rsi",
        *bands,
        "trend",
        "momentum",
    )


def _needs_preaggregation(fetches: DataFrame) -> Column:
    """Build a predicate matching the tickers for which deduplication justifies an extra shuffle.

    A ticker matches if its row count exceeds the average per task, at least half its rows are duplicates, or any row
    lacks the ``record_id`` used to order the replay. If there are too many such tickers for an IN list, all tickers
    match. The approximate count affects only performance, never results.
    """
    row_count = col("rows")
    approx_versions = approx_count_distinct(
        xxhash64("bar_date", "report_date"), rsd=0.15
    )
    aggregates = (
        count("*").alias("rows"),
        count("record_id").alias("with_id"),
        approx_versions.alias("versions"),
    )
    counts = checkpoint_dataframe(fetches.groupBy("ticker").agg(*aggregates))
    rows_per_task = (
        counts.agg(F.sum(row_count)).first()[0] or 0
    ) / get_shuffle_parallelism(fetches.sparkSession)
    selected = counts.where(
        (row_count > rows_per_task)
        | (row_count >= 2 * col("versions"))
        | (row_count > col("with_id"))
    )
    tickers = [row.ticker for row in selected.take(_MOST_LISTED_TICKERS + 1)]
    return (
        col("ticker").isin(tickers)
        if len(tickers) <= _MOST_LISTED_TICKERS
        else lit(True)
    )


def _replay_versions(versions: pa.Table) -> pa.Table:
    """Build one ticker's reports from the latest version of each bar, by ``record_id``, as of each report date."""
    versions = versions.sort_by("record_id")
    bar_dates, bar_idx = np.unique(versions["bar_date"].to_numpy(), return_inverse=True)
    report_dates, report_idx = np.unique(
        versions["report_date"].to_numpy(), return_inverse=True
    )
    as_of_idx = np.full((1, len(bar_dates)), -1)
    reports = []
    for offset in range(0, len(report_dates), _REPORTS_AT_ONCE):
        batch_dates = report_dates[offset : offset + _REPORTS_AT_ONCE]
        updates = np.full((len(batch_dates), len(bar_dates)), -1)
        version_idx = np.flatnonzero(
            (report_idx >= offset) & (report_idx < offset + len(batch_dates))
        )
        np.maximum.at(
            updates,
            (report_idx[version_idx] - offset, bar_idx[version_idx]),
            version_idx,
        )
        as_of_idx = np.maximum(np.maximum.accumulate(updates), as_of_idx[-1])
        key_columns = {
            "ticker": pa.repeat(versions["ticker"][0], len(batch_dates)),
            "report_date": batch_dates,
        }
        reports.append(
            pa.table(
                {**key_columns, **_summarise_snapshots(versions, bar_dates, as_of_idx)}
            )
        )
    return pa.concat_tables(reports)


def _summarise_snapshots(
    versions: pa.Table, days: np.ndarray, as_of_idx: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    has_bar = as_of_idx >= 0
    close, high, low, volume = (
        np.ma.masked_invalid(np.append(versions[name].to_numpy(), np.nan)[as_of_idx])
        for name in _VALUES
    )
    stats = (
        close.mean(axis=1),
        high.max(axis=1),
        low.min(axis=1),
        volume.mean(axis=1),
        volume.sum(axis=1),
    )
    in_window = has_bar & (
        np.cumsum(has_bar[:, ::-1], axis=1)[:, ::-1] <= LOOKBACK_BARS + 1
    )
    window_offsets = np.append(0, np.cumsum(in_window.sum(axis=1)))
    return {
        "bars": has_bar.sum(axis=1),
        "last_date": days[::-1][has_bar[:, ::-1].argmax(axis=1)],
        **{name: pa.array(values) for name, values in zip(_STATISTICS, stats)},
        "closes": pa.ListArray.from_arrays(window_offsets, pa.array(close[in_window])),
    }
