"""Trade-level metrics. Each operator takes the raw tick feed and handles skew from high-volume tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
)

from candlemill.functions.running import (
    RunningMax,
    RunningMin,
    RunningMoments,
    RunningSum,
)
from candlemill.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_minutes,
    minutes,
)
from candlemill.operators.indicators import BAND_WIDTH
from candlemill.operators.slices import Slices
from candlemill.operators.versions import (
    TRADE_ORDER,
    minute_bars,
    trades,
    filter_valid_ticks,
)


def running_vwap(ticks: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """Compute the running daily volume, VWAP, high and low per ticker at every trade."""

    def add_bar_date(df: DataFrame) -> DataFrame:
        return df.withColumn("bar_date", col("traded_at").cast("date"))

    price, shares = col("price"), col("shares")
    slices = Slices.measure(
        add_bar_date(ticks), ["ticker", "bar_date"], TRADE_ORDER, rows_per_slice
    )
    aggs = {
        "day_volume": RunningSum(shares),
        "turnover": RunningSum(price * shares),
        "day_high": RunningMax(price),
        "day_low": RunningMin(price),
    }
    vwap = least(greatest(col("turnover") / col("day_volume"), "day_low"), "day_high")
    return slices.running(add_bar_date(trades(ticks)), aggs).select(
        "trade_id",
        "ticker",
        "bar_date",
        "day_volume",
        vwap.alias("vwap"),
        "day_high",
        "day_low",
    )


def trailing_time_bands(
    ticks: DataFrame,
    window_minutes: int = 20,
    width: float = BAND_WIDTH,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Compute per-ticker Bollinger bands over the ``window_minutes`` up to and including each trade's timestamp.

    A sliding range frame would be re-aggregated for every row, which is quadratic for a high-volume ticker.
    Instead, time is split into blocks of the window length. Each window then covers a prefix of its own block and a
    suffix of the previous block, split at the same offset, and both are running aggregates. Every trade is therefore
    assigned to its own block and the next, and one pass in each direction computes the result.
    """
    block_micros = window_minutes * 60 * MICROS_PER_SECOND
    is_own_block = col("is_home")
    price = col("price")
    price_stats = col("prices")

    def assign_blocks(df: DataFrame) -> DataFrame:
        df = df.withColumn("micros", epoch_micros(col("traded_at")))
        df = df.withColumn("offset", pmod("micros", lit(block_micros)))
        df = df.withColumn("is_home", explode(lit([False, True])))
        block = (
            col("micros")
            - col("offset")
            + when(is_own_block, 0).otherwise(block_micros)
        )
        return df.select(
            "ticker", block.alias("block"), "offset", is_own_block, "trade_id", price
        )

    # At equal offsets the replicated row sorts first, which excludes a trade exactly one window old from the tail.
    slices = Slices.measure(
        assign_blocks(ticks), ["ticker", "block"], ["offset", "is_home"], rows_per_slice
    )
    aggs = {
        "head": RunningMoments(when(is_own_block, price)),
        "tail": RunningMoments(when(~is_own_block, price), backward=True),
    }
    partial_df = slices.running(assign_blocks(trades(ticks)), aggs).where(is_own_block)
    window_stats_df = partial_df.withColumn(
        "prices", RunningMoments.merge(col("tail"), col("head"))
    )

    count = price_stats["count"]
    is_flat = price_stats["low"] == price_stats["high"]
    middle_band = when(is_flat, price).otherwise(price_stats["mean"])
    band_offset = width * sqrt(
        when(is_flat, 0.0).otherwise(price_stats["variance"])
        * try_divide(count, count - 1)
    )
    return window_stats_df.select(
        "trade_id",
        "ticker",
        count.alias("window_trades"),
        middle_band.alias("bb_middle"),
        (middle_band + band_offset).alias("bb_upper"),
        (middle_band - band_offset).alias("bb_lower"),
    )


def trades_with_last_bar(
    ticks: DataFrame, polls: DataFrame, rows_per_slice: int | None = None
) -> DataFrame:
    """Join each trade to its ticker's latest completed minute bar and compute the percentage gap to that close.

    This as-of join unions trades with bars, timestamped at their end, and forward-fills the latest bar.
    """

    def build_timeline(trades_df: DataFrame, bars_df: DataFrame) -> DataFrame:
        bar_end = col("bar_start") + minutes(1)
        bar = struct("bar_start", "close_price")
        bar_events_df = bars_df.select(
            "ticker", bar_end.alias("moment"), bar.alias("bar")
        )
        trade_events_df = trades_df.select(
            "ticker", col("traded_at").alias("moment"), "trade_id", "price"
        )
        return trade_events_df.unionByName(bar_events_df, allowMissingColumns=True)

    slices = Slices.measure(
        build_timeline(ticks, polls), ["ticker"], ["moment"], rows_per_slice
    )
    events_df = build_timeline(
        trades(ticks), minute_bars(polls).where(col("close_price") > 0)
    )
    matched_df = slices.running(events_df, {"last_bar": RunningMax(col("bar"))}).where(
        col("trade_id").isNotNull()
    )
    close = col("last_bar.close_price")
    return matched_df.select(
        "trade_id",
        "ticker",
        "price",
        col("last_bar.bar_start").alias("bar_start"),
        close.alias("bar_close"),
        (100 * (col("price") - close) / close).alias("gap_pct"),
    )


def downsample_trades(ticks: DataFrame) -> DataFrame:
    """Downsample to the first, last, lowest and highest trade per ticker and clock hour, preserving the chart shape.

    A trade that meets several criteria is returned once. Ties on the lowest or highest price go to the earliest trade.
    Redeliveries do not affect the result, so no deduplication is needed and only the selected trades are shuffled.
    """
    point = struct(*TRADE_ORDER, "price")
    aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "low": min_by(point, struct("price", *TRADE_ORDER)),
        "high": min_by(point, struct(-col("price"), *TRADE_ORDER)),
    }
    hourly_groups = filter_valid_ticks(ticks).groupBy(
        "ticker", floor_minutes(col("traded_at"), 60).alias("hour_start")
    )
    hourly_df = hourly_groups.agg(*(agg.alias(name) for name, agg in aggs.items()))
    return hourly_df.withColumn("point", explode(array_distinct(array(*aggs)))).select(
        "point.trade_id",
        "ticker",
        "hour_start",
        "point.traded_at",
        "point.price",
        *(
            (col("point.trade_id") == col(name)["trade_id"]).alias(f"is_{name}")
            for name in aggs
        ),
    )


def compute_arrival_delays(ticks: DataFrame) -> DataFrame:
    """Count valid trades, redeliveries and arrivals over each delay threshold per trade date, with the max delay."""
    deliveries_df = (
        filter_valid_ticks(ticks, "received_at")
        .groupBy(*TRADE_ORDER, "received_at")
        .count()
    )
    delay = (
        epoch_micros(col("received_at")) - epoch_micros(col("traded_at"))
    ) / MICROS_PER_SECOND
    thresholds = {
        "over_a_second": 1,
        "over_a_minute": 60,
        "over_an_hour": 3_600,
        "over_a_day": 86_400,
    }
    return deliveries_df.groupBy(col("traded_at").cast("date").alias("trade_date")).agg(
        F.count("*").alias("trades"),
        F.sum(col("count") - 1).alias("redelivered"),
        *(
            count_if(delay > seconds).alias(name)
            for name, seconds in thresholds.items()
        ),
        F.max(delay).alias("longest_delay_seconds"),
    )
