"""Recursive indicators, where each value depends on the previous one. All take daily bars with a positive close."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, try_divide, unix_date, when

from candlemill.operators.histories import Panel, apply_kernel_per_bar
from candlemill.operators.indicators import RSI_BARS
from candlemill.schemas import DAILY_KEY


def _exponential_average(values: np.ndarray, length: int) -> np.ndarray:
    alpha, ema = 2 / (length + 1), values.copy()
    for t in range(1, len(values)):
        ema[t] = ema[t - 1] + alpha * (values[t] - ema[t - 1])
    return ema


def _wilder_average(values: np.ndarray, length: int) -> np.ndarray:
    """Apply Wilder's smoothing (alpha = 1 / ``length``), seeded with a simple mean starting at the second bar."""
    average = np.full_like(values, np.nan)
    if len(values) > length:
        average[length] = values[1 : length + 1].mean(axis=0)
    for t in range(length + 1, len(values)):
        average[t] = ((length - 1) * average[t - 1] + values[t]) / length
    return average


def macd(
    priced_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference ``macd``, and its EMA ``macd_signal``."""
    output_columns = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"]

    def kernel(panel: Panel) -> dict[str, np.ndarray]:
        close = panel["close_price"]
        fast_ema = _exponential_average(close, fast)
        slow_ema = _exponential_average(close, slow)
        macd_line = fast_ema - slow_ema
        return dict(
            zip(
                output_columns,
                [
                    fast_ema,
                    slow_ema,
                    macd_line,
                    _exponential_average(macd_line, signal),
                ],
            )
        )

    output_schema = ", ".join(f"{name} double" for name in output_columns)
    return apply_kernel_per_bar(
        priced_bars, ["close_price"], kernel, output_schema
    ).select(*DAILY_KEY, *output_columns)


def compute_wilder_rsi_and_atr(
    priced_bars: DataFrame, length: int = RSI_BARS
) -> DataFrame:
    """Compute Wilder's RSI and average true range, starting once ``length`` price changes are available."""

    def kernel(panel: Panel) -> dict[str, np.ndarray]:
        close = panel["close_price"]
        prev_close = np.roll(close, 1, axis=0)
        range_prices = [panel["high_price"], panel["low_price"], close, prev_close]
        return {
            "gain": _wilder_average(np.maximum(close - prev_close, 0), length),
            "loss": _wilder_average(np.maximum(prev_close - close, 0), length),
            "atr": _wilder_average(
                np.fmax.reduce(range_prices) - np.fmin.reduce(range_prices), length
            ),
        }

    price_columns = ["high_price", "low_price", "close_price"]
    smoothed = apply_kernel_per_bar(
        priced_bars, price_columns, kernel, "gain double, loss double, atr double"
    )
    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return smoothed.where(col("atr").isNotNull()).select(
        *DAILY_KEY, rsi.alias("wilder_rsi"), "atr"
    )


def find_price_swings(
    priced_bars: DataFrame, reversal_threshold: float = 0.05
) -> DataFrame:
    """Find alternating peaks and troughs (ZigZag pivots) confirmed by a reversal of at least ``reversal_threshold``.

    Each series is assumed to start in an uptrend. Its last pivot is unconfirmed and therefore excluded.
    """
    fall_ratio = round(1 - reversal_threshold, 9)
    rise_ratio = round(1 + reversal_threshold, 9)

    def kernel(panel: Panel) -> dict[str, np.ndarray]:
        close = panel["close_price"]
        day_number = panel["day_number"]
        ticker_idx = np.arange(close.shape[1])
        pivot_idx = np.zeros(len(ticker_idx), int)
        is_rising = np.ones(len(ticker_idx), bool)
        confirmed_on = np.full_like(close, np.nan)
        is_peak = np.zeros(close.shape, bool)
        for t in range(1, len(close)):
            pivot_price = close[pivot_idx, ticker_idx]
            ratio = np.round(close[t] / pivot_price, 9)
            is_reversal = np.where(is_rising, ratio <= fall_ratio, ratio >= rise_ratio)
            is_new_extreme = np.where(
                is_rising, close[t] > pivot_price, close[t] < pivot_price
            )
            confirmed_idx = pivot_idx[is_reversal], ticker_idx[is_reversal]
            confirmed_on[confirmed_idx], is_peak[confirmed_idx] = (
                day_number[t, is_reversal],
                is_rising[is_reversal],
            )
            pivot_idx[is_reversal | is_new_extreme] = t
            is_rising ^= is_reversal
        return {"confirmed_on": confirmed_on, "is_peak": is_peak}

    bars = priced_bars.withColumn("day_number", unix_date("bar_date"))
    flagged = apply_kernel_per_bar(
        bars, ["close_price", "day_number"], kernel, "confirmed_on int, is_peak boolean"
    )
    return flagged.where(col("confirmed_on").isNotNull()).select(
        *DAILY_KEY,
        when(col("is_peak"), "peak").otherwise("trough").alias("kind"),
        "close_price",
        date_from_unix_date("confirmed_on").alias("confirmed_on"),
    )
