"""Queries over individual trades and the minute feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import candles, indicators, sketches, trades
from candlemill.operators.revisions import deduplicate_minute_polls
from candlemill.plans.defaults import HISTORY_END, HISTORY_START
from candlemill.plans.inputs import read_minute_bars
from candlemill.sources.tables import read_table


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute candles, each with the ticker's latest price for that day."""
    return candles.with_current_price(
        candles.build_minute_candles(read_table(spark, data_dir, "trade_ticks"))
    )


def daily_bars_range(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Aggregate trades into daily candles from ``start`` (inclusive) to ``end`` (exclusive)."""
    return candles.build_daily_candles(
        read_table(spark, data_dir, "trade_ticks"), start, end
    )


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles per session so that thin extended-hours trading doesn't distort the regular-hours candle."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    calendar = read_table(spark, data_dir, "trading_calendar")
    return candles.build_session_candles(ticks, calendar)


def dedupe_minute_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each minute bar, with its delivery count and whether it was revised."""
    return deduplicate_minute_polls(read_table(spark, data_dir, "minute_polls"))


def resample_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute bars into 5-minute, 15-minute and hourly candles for charts."""
    return candles.resample_minutes(read_minute_bars(spark, data_dir))


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each polled day's minute series, forward-filling the price for minutes without trades."""
    return candles.fill_minute_gaps(read_table(spark, data_dir, "minute_polls"))


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands, RSI, trend and momentum for each minute bar."""
    return indicators.intraday_indicators(read_table(spark, data_dir, "minute_polls"))


def trailing_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands over a trailing 20-minute window for each trade."""
    return trades.trailing_time_bands(read_table(spark, data_dir, "trade_ticks"))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day's running volume, volume-weighted average price, high and low at each trade."""
    return trades.running_vwap(read_table(spark, data_dir, "trade_ticks"))


def trades_asof_minute_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest completed minute bar to measure how far the published price lags."""
    ticks = read_table(spark, data_dir, "trade_ticks")
    polls = read_table(spark, data_dir, "minute_polls")
    return trades.trades_with_last_bar(ticks, polls)


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four trades per ticker and hour, preserving a price chart's shape and extremes."""
    return trades.downsample_trades(read_table(spark, data_dir, "trade_ticks"))


def trade_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trade arrival delays by day to show how long late data can still change a published candle."""
    return trades.compute_arrival_delays(read_table(spark, data_dir, "trade_ticks"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and minute bar counts in the raw minute feed by day, by month and overall."""
    return sketches.estimate_distinct_bars(read_table(spark, data_dir, "minute_polls"))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 1% of a day's trade feed, with estimated row counts."""
    return sketches.estimate_frequent_tickers(
        read_table(spark, data_dir, "trade_ticks")
    )
