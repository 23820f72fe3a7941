"""Detect and backtest trading signals based on technical indicators.

All functions take daily bars; ``priced_bars`` must have a positive close.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sort_array,
    struct,
    when,
)

from candlemill.functions.numbers import percent_change
from candlemill.operators.indicators import (
    breakout_side,
    daily_window,
    rolling_mean_close,
    trend_label,
    with_bollinger_bands,
    with_rsi,
    with_trend,
)
from candlemill.operators.statistics import describe_distribution
from candlemill.schemas import DAILY_KEY


def _with_run_start(bars: DataFrame, label_column: str) -> DataFrame:
    """Add a per-ticker row ``number`` and ``run_start``, the row number at which ``label_column`` last changed."""
    window = daily_window()
    has_changed = ~col(label_column).eqNullSafe(lag(label_column).over(window))
    flagged = bars.withColumns(
        {"number": row_number().over(window), "changed": has_changed}
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn(
        "run_start", F.max(when(col("changed"), col("number"))).over(running_window)
    )


def find_trend_runs(priced_bars: DataFrame) -> DataFrame:
    """Group each ticker's consecutive bars with the same trend into runs and compute the price change in each."""
    labelled = with_trend(priced_bars).withColumn(
        "trend_before", lag("trend").over(daily_window())
    )
    runs = _with_run_start(labelled, "trend").groupBy("ticker", "run_start")
    return runs.agg(
        F.min("bar_date").alias("start_date"),
        F.max("bar_date").alias("end_date"),
        F.min("trend").alias("trend"),
        min_by("trend_before", "bar_date").alias("previous_trend"),
        count("*").alias("bars"),
        percent_change(
            max_by("close_price", "bar_date"), min_by("close_price", "bar_date")
        ).alias("change_pct"),
    ).drop("run_start")


def find_band_breakouts(priced_bars: DataFrame) -> DataFrame:
    """Find closes outside the Bollinger bands, with a ``streak`` count of consecutive breakouts on the same side."""
    upper = col("bb_upper")
    lower = col("bb_lower")
    side = col("side")
    labelled = with_bollinger_bands(priced_bars).withColumn(
        "side", breakout_side(col("close_price"), upper, lower)
    )
    breakouts = _with_run_start(labelled, "side").where(side.isNotNull())
    return breakouts.select(
        *DAILY_KEY,
        side,
        "close_price",
        when(side == "upper", upper).otherwise(lower).alias("band"),
        (col("number") - col("run_start") + 1).alias("streak"),
    )


def compute_rsi_signal_outcomes(
    priced_bars: DataFrame,
    horizons: Sequence[int] = (1, 5, 20),
    overbought: float = 70,
    oversold: float = 30,
) -> DataFrame:
    """Summarise market-wide forward returns, in percent, after the RSI crosses into overbought or oversold."""
    window = daily_window()
    rsi = col("rsi")
    prev_rsi = col("rsi_before")
    forward_returns = (
        struct(
            lit(horizon).alias("horizon"),
            percent_change(
                lead("close_price", horizon).over(window), col("close_price")
            ).alias("outcome"),
        )
        for horizon in horizons
    )
    bars = with_rsi(priced_bars).withColumn("rsi", F.round(rsi, 6))
    bars = bars.withColumns(
        {"rsi_before": lag(rsi).over(window), "outcomes": array(*forward_returns)}
    )
    crossed_above = (rsi > overbought) & (prev_rsi <= overbought)
    crossed_below = (rsi < oversold) & (prev_rsi >= oversold)
    signals = bars.where(crossed_above | crossed_below).select(
        when(crossed_above, "overbought").otherwise("oversold").alias("signal_kind"),
        inline("outcomes"),
    )
    return describe_distribution(
        signals, ["signal_kind", "horizon"], "outcome"
    ).withColumnsRenamed(
        {
            "count": "signals",
            "mean": "mean_outcome",
            "median": "median_outcome",
            "positive_share": "up_share",
        }
    )


def backtest_moving_average_pairs(
    priced_bars: DataFrame,
    shorts: Sequence[int] = (5, 10, 20),
    longs: Sequence[int] = (20, 50, 100),
) -> DataFrame:
    """Backtest each short/long SMA pair, reporting growth before costs from holding a ticker only during uptrends.

    Each SMA is computed once and all pairs are aggregated as columns, which avoids duplicating bars for every pair.
    """
    window = daily_window()
    pairs = {
        f"up_{short}_{long}": (short, long)
        for short in shorts
        for long in longs
        if short < long
    }
    smas = {
        f"sma_{length}": rolling_mean_close(length)
        for length in sorted({*shorts, *longs})
    }
    bars = priced_bars.withColumns(
        {**smas, "next_ratio": lead("close_price").over(window) / col("close_price")}
    )
    trends = {
        name: trend_label(col(f"sma_{short}"), col(f"sma_{long}"))
        for name, (short, long) in pairs.items()
    }
    bars = bars.withColumns(
        {name: trend == "Uptrend" for name, trend in trends.items()}
    )
    bars = bars.withColumns(
        {f"was_{name}": lag(name, 1, False).over(window) for name in pairs}
    )

    def aggregate_pair_metrics(signal_column: str) -> Column:
        short, long = pairs[signal_column]
        held_ratio = when(col(signal_column), col("next_ratio"))
        return struct(
            lit(short).alias("short_bars"),
            lit(long).alias("long_bars"),
            count_if(col(signal_column) & ~col(f"was_{signal_column}")).alias(
                "entries"
            ),
            count(held_ratio).alias("bars_held"),
            coalesce(product(held_ratio), lit(1.0)).alias("growth"),
        )

    buy_and_hold_growth = max_by("close_price", "bar_date") / min_by(
        "close_price", "bar_date"
    )
    pair_metrics = array(*map(aggregate_pair_metrics, pairs))
    results = bars.groupBy("ticker").agg(
        pair_metrics.alias("results"), buy_and_hold_growth.alias("hold_growth")
    )
    return results.select("ticker", inline("results"), "hold_growth")


def find_volume_spikes(
    bars: DataFrame, length: int = 20, factor: float = 3.0
) -> DataFrame:
    """Find bars whose volume exceeds ``factor`` times the exact median volume of the previous ``length`` bars."""
    volume = col("volume")
    baseline = col("usual_volume")
    prev_volumes = array(
        *(lag(volume, offset).over(daily_window()) for offset in range(length, 0, -1))
    )
    candidates = (
        bars.where(volume >= 0)
        .withColumn("earlier", prev_volumes)
        .where(col("earlier")[0].isNotNull())
    )
    middle_values = F.slice(sort_array("earlier"), (length + 1) // 2, 2 - length % 2)
    median = aggregate(middle_values, lit(0.0), lambda total, value: total + value) / (
        2 - length % 2
    )
    spikes = candidates.withColumn("usual_volume", median).where(
        (volume > factor * baseline) & (baseline > 0)
    )
    return spikes.select(
        *DAILY_KEY, volume, baseline, (volume / baseline).alias("volume_ratio")
    )
