"""Technical indicators over rolling windows of each ticker's bars.

Each ``with_*`` function adds columns computed from ``close_price``. A window covers the current and preceding bars,
and is partial at the start of a series; a null close counts towards its length but is ignored by aggregates. Undefined
results, such as division by zero or the standard deviation of one value, are null. All functions share one ``series``
window spec, so chaining them costs only one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.operators.slices import Slices
from candlemill.operators.versions import minute_bars
from candlemill.schemas import MINUTE_KEY

# Standard window lengths (in bars) and Bollinger band width (in standard deviations).
BAND_BARS = 20
BAND_WIDTH = 2.0
RSI_BARS = 14
SHORT_BARS = 5
LONG_BARS = 20
MOMENTUM_BARS = 5

# Number of preceding bars needed to compute a bar's standard indicators.
LOOKBACK_BARS = max(BAND_BARS - 1, LONG_BARS - 1, RSI_BARS, MOMENTUM_BARS)

# Relative tolerance for equality, so that floating-point noise is not reported as a trend or breakout.
TOLERANCE = 1e-9

BAND_COLUMNS = ("bb_middle", "bb_std", "bb_upper", "bb_lower")
RSI_COLUMNS = ("price_change", "gain", "loss", "avg_gain", "avg_loss", "rsi")
TREND_COLUMNS = ("sma_5", "sma_20", "trend")
INDICATOR_COLUMNS = (*BAND_COLUMNS, "rsi", *TREND_COLUMNS, "momentum")


def daily_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def trailing_window(length: int, series: WindowSpec | None = None) -> WindowSpec:
    """Return a window over the current bar and the ``length - 1`` preceding bars."""
    if length < 1:
        raise ValueError(f"A window needs at least one bar, not {length}.")
    return (series or daily_window()).rowsBetween(1 - length, Window.currentRow)


def lag_close(offset: int = 1, series: WindowSpec | None = None) -> Column:
    return lag("close_price", offset).over(series or daily_window())


def rolling_mean_close(length: int, series: WindowSpec | None = None) -> Column:
    return avg("close_price").over(trailing_window(length, series))


def trend_label(short_mean: Column, long_mean: Column) -> Column:
    """Return Uptrend if the short mean is above the long mean, Downtrend if below, and Sideways if equal or null."""
    spread = short_mean - long_mean
    margin = TOLERANCE * F.abs(long_mean)
    return (
        when(spread > margin, "Uptrend")
        .when(spread < -margin, "Downtrend")
        .otherwise("Sideways")
    )


def breakout_side(price: Column, upper: Column, lower: Column) -> Column:
    """Return ``upper`` or ``lower`` if the price is outside that band, otherwise null. Assumes a positive price."""
    margin = TOLERANCE * price
    return when(price - upper > margin, "upper").when(lower - price > margin, "lower")


def with_returns(bars: DataFrame, series: WindowSpec | None = None) -> DataFrame:
    """Add ``prev_close`` and ``daily_return``, the percentage change from the previous close."""
    prev_close = col("prev_close")
    bars = bars.withColumn("prev_close", lag_close(1, series))
    return bars.withColumn(
        "daily_return", try_divide(col("close_price") - prev_close, prev_close) * 100
    )


def with_momentum(
    bars: DataFrame, length: int = MOMENTUM_BARS, series: WindowSpec | None = None
) -> DataFrame:
    """Add ``momentum``, the close minus the close ``length`` bars earlier."""
    return bars.withColumn("momentum", col("close_price") - lag_close(length, series))


def with_bollinger_bands(
    bars: DataFrame,
    length: int = BAND_BARS,
    width: float = BAND_WIDTH,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add the close's rolling mean and sample standard deviation, and bands ``width`` deviations around the mean."""
    stddev = stddev_samp("close_price").over(trailing_window(length, series))
    bars = bars.withColumns(
        {"bb_middle": rolling_mean_close(length, series), "bb_std": stddev}
    )
    middle = col("bb_middle")
    band_offset = width * col("bb_std")
    return bars.withColumns(
        {"bb_upper": middle + band_offset, "bb_lower": middle - band_offset}
    )


def with_rsi(
    bars: DataFrame, length: int = RSI_BARS, series: WindowSpec | None = None
) -> DataFrame:
    """Add the relative strength index (RSI) and its intermediate columns, using simple averages of gains and losses.

    A null price change counts as zero gain and zero loss. The RSI is null, not 100, for a window with no losses.
    """
    bars = bars.withColumn("price_change", col("close_price") - lag_close(1, series))
    change, zero = col("price_change"), lit(0.0)
    bars = bars.withColumns(
        {"gain": greatest(zero, change), "loss": greatest(zero, -change)}
    )
    bars = bars.withColumns(
        {
            f"avg_{name}": avg(name).over(trailing_window(length, series))
            for name in ("gain", "loss")
        }
    )
    return bars.withColumn("rsi", 100 - 100 / (1 + try_divide("avg_gain", "avg_loss")))


def with_trend(
    bars: DataFrame,
    short_length: int = SHORT_BARS,
    long_length: int = LONG_BARS,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Add the moving averages ``sma_<short_length>`` and ``sma_<long_length>`` and the resulting ``trend`` label."""
    bars = bars.withColumns(
        {
            f"sma_{length}": rolling_mean_close(length, series)
            for length in (short_length, long_length)
        }
    )
    return bars.withColumn(
        "trend", trend_label(col(f"sma_{short_length}"), col(f"sma_{long_length}"))
    )


def with_indicators(bars: DataFrame, series: WindowSpec | None = None) -> DataFrame:
    """Add returns, momentum, RSI, Bollinger bands and trend using the standard window lengths."""
    for add_indicator in (with_returns, with_momentum, with_rsi):
        bars = add_indicator(bars, series=series)
    bars = with_bollinger_bands(
        bars.withColumn("sma_5", rolling_mean_close(SHORT_BARS, series)), series=series
    )
    # With the standard lengths the long moving average equals the middle band, so reuse it.
    middle = col("bb_middle")
    return bars.withColumns(
        {"sma_20": middle, "trend": trend_label(col("sma_5"), middle)}
    )


def get_latest_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Return each ticker's latest ``num_bars`` bars, ranked by ``age`` (1 is newest). Older bars are not shuffled."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("bar_date"))
    )
    return bars.withColumn("age", recency_rank).where(col("age") <= num_bars)


def compute_latest_indicators(bars: DataFrame) -> DataFrame:
    """Compute the indicators for each ticker's latest bar."""
    latest = with_indicators(get_latest_bars(bars, LOOKBACK_BARS + 1)).where(
        col("age") == 1
    )
    return latest.select("ticker", "bar_date", "close_price", *INDICATOR_COLUMNS)


def intraday_indicators(
    polls: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """Compute the indicators for each minute bar. A ticker's windows do not reset overnight or after gaps."""
    slices = Slices.measure(polls, ["ticker"], ["bar_start"], rows_per_slice)
    bars = minute_bars(polls).select(*MINUTE_KEY, "close_price")
    return slices.looking_back(bars, LOOKBACK_BARS, with_indicators).select(
        *bars.columns, *INDICATOR_COLUMNS
    )
