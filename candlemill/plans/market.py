"""Queries for trading signals, risk metrics and market-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import market, recurrences, signals, sketches
from candlemill.plans.inputs import read_daily_bars, read_minute_bars, read_priced_bars


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's history into runs of consecutive bars with the same trend, at moving-average crossovers."""
    return signals.find_trend_runs(read_priced_bars(spark, data_dir))


def bollinger_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside their Bollinger bands, with each breakout's duration so far."""
    return signals.find_band_breakouts(read_priced_bars(spark, data_dir))


def rsi_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5 and 20 bars after the RSI turns overbought or oversold."""
    return signals.compute_rsi_signal_outcomes(read_priced_bars(spark, data_dir))


def sma_pair_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest eight pairs of moving-average lengths, measuring each ticker's growth while its trend is Uptrend."""
    return signals.backtest_moving_average_pairs(read_priced_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker traded more than three times its baseline volume."""
    return signals.find_volume_spikes(read_daily_bars(spark, data_dir))


def price_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price peaks and troughs confirmed by a 5% reversal."""
    return recurrences.find_price_swings(read_priced_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancing and declining ticker counts, trend counts and the advance-decline line."""
    return market.compute_market_breadth(read_priced_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers."""
    return market.rank_top_movers(read_priced_bars(spark, data_dir))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's annualised 20-bar volatility and 52-week closing range."""
    return market.compute_rolling_risk(read_priced_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per ticker and polled day, the benchmark for evaluating volatility forecasts."""
    return market.compute_realized_volatility(read_minute_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return market.compute_max_drawdowns(read_priced_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta of each ticker's daily returns against the equal-weighted market."""
    return market.compute_market_betas(read_priced_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide daily return quantiles for each month, including tail quantiles."""
    return sketches.estimate_monthly_return_quantiles(read_priced_bars(spark, data_dir))
