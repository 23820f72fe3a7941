"""Queries for statistics and technical indicators of the daily bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import adjustments, indicators, recurrences, statistics
from candlemill.operators.candles import build_period_candles
from candlemill.operators.past_reports import build_point_in_time_reports
from candlemill.plans.inputs import read_daily_bars, read_priced_bars
from candlemill.schemas import DAILY_KEY
from candlemill.sources.tables import read_table


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean close, highest and lowest prices, and mean and total volume."""
    return statistics.compute_ticker_statistics(read_daily_bars(spark, data_dir))


def basic_stats_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide price and volume statistics as a single row."""
    return statistics.compute_market_statistics(read_daily_bars(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percent change from the previous close."""
    bars = indicators.with_returns(read_daily_bars(spark, data_dir))
    return bars.select(*DAILY_KEY, "close_price", "prev_close", "daily_return")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close, with bands two standard deviations above and below."""
    bars = indicators.with_bollinger_bands(read_daily_bars(spark, data_dir))
    return bars.select(*DAILY_KEY, *indicators.BAND_COLUMNS)


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and its underlying gains and losses."""
    return indicators.with_rsi(read_daily_bars(spark, data_dir)).select(
        *DAILY_KEY, *indicators.RSI_COLUMNS
    )


def moving_average_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar and 20-bar moving averages and classify each bar's trend."""
    return indicators.with_trend(read_daily_bars(spark, data_dir)).select(
        *DAILY_KEY, *indicators.TREND_COLUMNS
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change over five bars."""
    return indicators.with_momentum(read_daily_bars(spark, data_dir)).select(
        *DAILY_KEY, "close_price", "momentum"
    )


def indicators_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return, Bollinger bands, RSI, trend and momentum with a single sort."""
    bars = indicators.with_indicators(read_daily_bars(spark, data_dir))
    return bars.select(
        *DAILY_KEY, "close_price", "daily_return", *indicators.INDICATOR_COLUMNS
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis job's per-ticker report directly from fetched bars instead of history files."""
    return statistics.compute_ticker_summaries(
        indicators.with_indicators(read_daily_bars(spark, data_dir))
    )


def replay_past_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time summary reports for each ticker, using the data available as of each fetch date."""
    return build_point_in_time_reports(read_table(spark, data_dir, "daily_bars"))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators for each ticker's latest bar."""
    return indicators.compute_latest_indicators(read_daily_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD and signal lines over each ticker's full history."""
    return recurrences.macd(read_priced_bars(spark, data_dir))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and average true range with Wilder's smoothing, starting at each ticker's 15th bar."""
    return recurrences.compute_wilder_rsi_and_atr(read_priced_bars(spark, data_dir))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly candles for dashboards."""
    return build_period_candles(read_daily_bars(spark, data_dir))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes so that stock splits don't appear as price moves."""
    return adjustments.adjust_for_splits(read_daily_bars(spark, data_dir))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's split-adjusted price index and total return index (dividends reinvested), base 100."""
    return adjustments.compute_return_indexes(read_priced_bars(spark, data_dir))
