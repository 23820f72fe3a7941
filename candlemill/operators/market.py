"""Daily market-wide statistics and per-ticker risk metrics. ``priced_bars`` are daily bars with a positive close."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lead,
    log,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from candlemill.functions.numbers import correlation, percent_change, slope
from candlemill.operators.candles import resample_minutes
from candlemill.operators.indicators import (
    daily_window,
    lag_close,
    trailing_window,
    with_trend,
)
from candlemill.schemas import DAILY_KEY

SESSIONS_PER_YEAR = 252


def with_percent_returns(priced_bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``daily_return`` (in percent); both are null on a ticker's first bar."""
    bars = priced_bars.withColumn("prev_close", lag_close())
    return bars.withColumn(
        "daily_return", percent_change(col("close_price"), col("prev_close"))
    )


def returns(priced_bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for every bar except each ticker's first."""
    return (
        with_percent_returns(priced_bars)
        .where(col("prev_close").isNotNull())
        .select(*DAILY_KEY, "daily_return")
    )


def compute_market_breadth(priced_bars: DataFrame) -> DataFrame:
    """Count advancers, decliners, uptrends and downtrends per day, and add the cumulative advance-decline line."""
    close = col("close_price")
    prev_close = col("prev_close")
    trend = col("trend")
    bars = with_trend(with_percent_returns(priced_bars))
    daily_counts = bars.groupBy("bar_date").agg(
        count("*").alias("tickers"),
        count_if(close > prev_close).alias("advancers"),
        count_if(close < prev_close).alias("decliners"),
        count_if(trend == "Uptrend").alias("uptrends"),
        count_if(trend == "Downtrend").alias("downtrends"),
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of the number of tickers.
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        Window.orderBy("bar_date")
    )
    return daily_counts.withColumn("advance_decline_line", ad_line)


def rank_top_movers(priced_bars: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by return, rounded to six decimals, breaking ties by ticker.

    Filtering on the rank lets each task keep only its local top ``places`` rows per day and side before the shuffle.
    """
    close = col("close_price")
    prev_close = col("prev_close")
    movers = with_percent_returns(priced_bars).where(close != prev_close)
    labelled = movers.withColumn(
        "side", when(close > prev_close, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("bar_date", "side").orderBy(
        F.round(F.abs("daily_return"), 6).desc(), "ticker"
    )
    ranked = labelled.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= places
    )
    return ranked.select("bar_date", "side", "place", "ticker", close, "daily_return")


def compute_market_betas(priced_bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Regress each ticker's returns on the equal-weighted market return.

    Market returns are broadcast because they have one row per calendar day, regardless of the number of tickers.
    """
    ticker_returns = returns(priced_bars)
    market_returns = ticker_returns.groupBy("bar_date").agg(
        avg("daily_return").alias("market_return")
    )
    beta = slope("daily_return", "market_return")
    regressions = (
        ticker_returns.join(broadcast(market_returns), "bar_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (avg("daily_return") - beta * avg("market_return")).alias("alpha"),
            correlation("daily_return", "market_return").alias("correlation"),
        )
    )
    return regressions.where(col("observations") >= min_returns)


def compute_rolling_risk(
    priced_bars: DataFrame, length: int = 20, range_days: int = 364
) -> DataFrame:
    """Compute rolling annualised volatility over ``length`` bars and the high/low close over ``range_days`` days."""
    close = col("close_price")
    window = Window.partitionBy("ticker").orderBy("day_number")
    year_window = window.rangeBetween(-range_days, Window.currentRow)
    bars = priced_bars.withColumn("day_number", unix_date("bar_date"))
    bars = bars.withColumn("daily_return", percent_change(close, lag_close(1, window)))
    metrics = bars.withColumns(
        {
            "volatility": stddev_samp("daily_return").over(
                trailing_window(length, window)
            )
            * math.sqrt(SESSIONS_PER_YEAR),
            "year_high": F.max(close).over(year_window),
            "year_low": F.min(close).over(year_window),
        }
    )
    at_year_high = (close == col("year_high")).alias("at_year_high")
    return metrics.select(
        *DAILY_KEY, "volatility", "year_high", "year_low", at_year_high
    )


def compute_realized_volatility(
    minute_bars: DataFrame, width_minutes: int = 5
) -> DataFrame:
    """Compute intraday volatility per ticker and day: the square root of the sum of squared log returns, in percent.

    Returns are computed between buckets of ``width_minutes`` because one-minute returns are dominated by bid-ask
    bounce. Overnight returns are excluded, so a day needs at least two buckets with a positive close.
    """
    buckets = resample_minutes(
        minute_bars.where(col("close_price") > 0), [width_minutes]
    )
    window = Window.partitionBy(*DAILY_KEY).orderBy("bucket_start")
    log_return = col("move")
    bars = buckets.withColumn("bar_date", col("bucket_start").cast("date"))
    log_returns = bars.withColumn(
        "move", 100 * log(col("close_price") / lag_close(1, window))
    ).where(log_return.isNotNull())
    return log_returns.groupBy(*DAILY_KEY).agg(
        count("*").alias("observations"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_max_drawdowns(priced_bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, in percent, with its peak, trough and recovery dates.

    Each price history is split into episodes that start when the close reaches or exceeds the running maximum. The
    episode with the largest drawdown is selected (the earliest on ties); it recovers when the next episode starts.
    """
    close = col("close_price")
    peak = col("peak")
    bar_date = col("bar_date")
    running_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bars = priced_bars.withColumn("peak", F.max(close).over(running_window))
    bars = bars.withColumns(
        {
            "start": F.max(when(close == peak, bar_date)).over(running_window),
            "fall": 100 * (1 - close / peak),
        }
    )

    sort_key = struct((-F.round("fall", 6)).alias("rank"), bar_date, "fall")
    episodes = bars.groupBy("ticker", "start", "peak").agg(
        F.min(sort_key).alias("trough"), F.max("fall").alias("deepest")
    )
    episodes = episodes.withColumns(
        {
            "peak_date": F.min("start").over(Window.partitionBy("ticker", "peak")),
            "recovery_date": lead("start").over(
                Window.partitionBy("ticker").orderBy("start")
            ),
        }
    )
    max_drawdowns = episodes.groupBy("ticker").agg(
        F.min(struct("trough", "peak_date", "recovery_date")).alias("worst"),
        (F.max("deepest") > 0).alias("fell"),
    )
    has_drawdown = col("fell")
    return max_drawdowns.select(
        "ticker",
        col("worst.trough.fall").alias("max_drawdown_pct"),
        when(has_drawdown, col("worst.peak_date")).alias("peak_date"),
        when(has_drawdown, col("worst.trough.bar_date")).alias("trough_date"),
        when(has_drawdown, col("worst.recovery_date")).alias("recovery_date"),
    )
