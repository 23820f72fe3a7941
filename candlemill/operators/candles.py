"""Aggregation of trades into OHLCV candles, and resampling of candles to longer intervals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hour,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    struct,
    trunc,
    when,
)

from candlemill.functions.times import (
    format_time,
    format_date,
    floor_minutes,
    is_valid_time,
    minutes,
)
from candlemill.operators.versions import (
    TRADE_ORDER,
    drop_null_keys,
    latest_versions,
    minute_bars,
    trades,
)
from candlemill.schemas import BAR_VALUE_COLUMNS, CANDLE_COLUMNS, DAILY_KEY

# Sessions open at 09:30. The trading calendar can override the default session length.
OPENING_MINUTE = 9 * 60 + 30
SESSION_MINUTES = 390


def trade_candle_aggregates() -> list[Column]:
    """Return aggregate expressions for the OHLCV values and trade count of a group of trades."""
    sort_key = struct(*TRADE_ORDER)
    return [
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum("shares").alias("volume"),
        count("*").alias("trades"),
    ]


def bar_candle_aggregates(sort_key: Column) -> list[Column]:
    """Return OHLCV aggregate expressions for a group of bars. Each ignores nulls and is null if all inputs are null."""
    return [
        min_by("open_price", when(col("open_price").isNotNull(), sort_key)).alias(
            "open_price"
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", when(col("close_price").isNotNull(), sort_key)).alias(
            "close_price"
        ),
        F.sum("volume").alias("volume"),
    ]


def build_minute_candles(ticks: DataFrame) -> DataFrame:
    """Build one candle per ticker and minute with at least one trade."""
    minute = floor_minutes(col("traded_at")).alias("bar_start")
    return trades(ticks).groupBy("ticker", minute).agg(*trade_candle_aggregates())


def with_current_price(candles: DataFrame) -> DataFrame:
    """Convert minute candles to the feed format: date and time strings, and the day's last close as current price."""
    bar_start = col("bar_start")
    day_window = Window.partitionBy("ticker", bar_start.cast("date"))
    return candles.select(
        "ticker",
        format_date(bar_start).alias("date_text"),
        format_time(bar_start).alias("time_text"),
        *CANDLE_COLUMNS,
        "trades",
        max_by("close_price", bar_start).over(day_window).alias("current_price"),
    )


def build_daily_candles(ticks: DataFrame, start: date, end: date) -> DataFrame:
    """Build one candle per ticker and day with at least one trade, from ``start`` inclusive to ``end`` exclusive."""
    traded_at = col("traded_at")
    in_range = ticks.where(
        (traded_at >= lit(start).cast("timestamp_ntz"))
        & (traded_at < lit(end).cast("timestamp_ntz"))
    )
    return (
        trades(in_range)
        .groupBy("ticker", traded_at.cast("date").alias("bar_date"))
        .agg(*trade_candle_aggregates())
    )


def build_session_candles(ticks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one candle per ticker, day and ``session_part``: ``before``, ``regular``, ``after`` or ``closed``.

    ``closed`` covers non-trading days. The calendar has only one row per day, so it is broadcast.
    """
    traded_at = col("traded_at")
    session_length = col("length")
    sessions = calendar.where("is_session").select(
        col("calendar_date").alias("bar_date"),
        coalesce("session_minutes", lit(SESSION_MINUTES)).alias("length"),
    )
    minutes_since_open = hour(traded_at) * 60 + F.minute(traded_at) - OPENING_MINUTE
    session_part = (
        when(session_length.isNull(), "closed")
        .when(minutes_since_open < 0, "before")
        .when(minutes_since_open < session_length, "regular")
        .otherwise("after")
    )
    joined = (
        trades(ticks)
        .withColumn("bar_date", traded_at.cast("date"))
        .join(broadcast(sessions), "bar_date", "left")
    )
    return joined.groupBy(*DAILY_KEY, session_part.alias("session_part")).agg(
        *trade_candle_aggregates()
    )


def roll_up_minutes_to_days(bars: DataFrame) -> DataFrame:
    """Aggregate minute bars into one candle per ticker and day, including the bar count."""
    bar_start = col("bar_start")
    grouped = bars.groupBy("ticker", bar_start.cast("date").alias("bar_date"))
    return grouped.agg(*bar_candle_aggregates(bar_start), count("*").alias("minutes"))


def resample_minutes(bars: DataFrame, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Resample minute bars into midnight-aligned buckets of each width. All widths share one shuffle."""
    bar_start = col("bar_start")
    width = col("width_minutes")
    exploded = bars.withColumn("width_minutes", explode(lit(list(widths))))
    buckets = exploded.groupBy(
        "ticker", width, floor_minutes(bar_start, width).alias("bucket_start")
    )
    return buckets.agg(*bar_candle_aggregates(bar_start), count("*").alias("minutes"))


def build_period_candles(
    bars: DataFrame, kinds: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Aggregate daily bars by ``week`` (starting Monday), ``month``, ``quarter`` or ``year``."""
    periods = (
        struct(
            lit(kind).alias("period_kind"),
            trunc("bar_date", kind).alias("period_start"),
        )
        for kind in kinds
    )
    grouped = bars.select("*", inline(array(*periods))).groupBy(
        "ticker", "period_kind", "period_start"
    )
    return grouped.agg(
        *bar_candle_aggregates(col("bar_date")), count("*").alias("bars")
    )


def fill_minute_gaps(polls: DataFrame) -> DataFrame:
    """Fill missing minutes between the first and last bar of each ticker and day, forward-filling the close.

    Each bar is exploded into the minutes up to the next bar, which avoids building and joining a minute grid.
    """
    bar_start = col("bar_start")
    minute = col("minute")
    bars = minute_bars(polls.withColumn("bar_start", floor_minutes(bar_start)))
    day_window = Window.partitionBy("ticker", bar_start.cast("date")).orderBy(bar_start)
    forward_filled = bars.withColumns(
        {
            "close_price": last("close_price", ignorenulls=True).over(day_window),
            "last_minute": coalesce(
                lead(bar_start).over(day_window) - minutes(1), bar_start
            ),
        }
    )
    return forward_filled.withColumn(
        "minute", explode(sequence(bar_start, "last_minute", minutes(1)))
    ).select(
        "ticker",
        minute.alias("bar_start"),
        "close_price",
        when(minute == bar_start, col("volume")).otherwise(0).alias("volume"),
        (minute != bar_start).alias("is_filled"),
    )


def reduce_to_daily_bars(records: DataFrame, version_col: str) -> DataFrame:
    """Reduce a mix of daily and minute records to one bar per ticker and day, with its ``origin`` and ``minutes``.

    Records with a null ``time_text`` are daily bars, and the latest version takes precedence. Days without a daily
    bar are aggregated from the latest version of each minute bar, and have null dividends and splits.
    """
    time_text = col("time_text")
    time_key = col("clock")
    valid_records = drop_null_keys(records, DAILY_KEY).where(
        time_text.isNull() | is_valid_time(time_text)
    )
    keyed_records = valid_records.withColumn(
        "clock", replace(time_text, lit(":")).try_cast("int")
    )
    dedup_key = [*DAILY_KEY, "clock"]
    bars = latest_versions(
        keyed_records.select(*dedup_key, version_col, *BAR_VALUE_COLUMNS),
        dedup_key,
        [version_col],
    )

    is_daily = time_key.isNull()
    has_daily = col("has_daily")
    aggregated = bars.groupBy(*DAILY_KEY).agg(
        bool_or(is_daily).alias("has_daily"),
        count(time_key).alias("minutes"),
        struct(
            *(
                F.max(when(is_daily, col(name))).alias(name)
                for name in BAR_VALUE_COLUMNS
            )
        ).alias("daily"),
        *bar_candle_aggregates(time_key),
    )
    return aggregated.select(
        *DAILY_KEY,
        when(has_daily, "daily").otherwise("minutes").alias("origin"),
        "minutes",
        *(
            when(has_daily, col("daily")[name]).otherwise(col(name)).alias(name)
            for name in CANDLE_COLUMNS
        ),
        "daily.dividends",
        "daily.stock_splits",
    )
