"""Data quality checks: rule validation, trading calendar gap detection and feed reconciliation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    sort_array,
    split,
    try_divide,
    when,
)

from candlemill.functions.numbers import is_positive
from candlemill.operators.candles import roll_up_minutes_to_days, resample_minutes
from candlemill.operators.versions import drop_null_keys
from candlemill.schemas import DAILY_KEY, MINUTE_KEY, PRICE_COLUMNS


def _get_trading_sessions(calendar: DataFrame) -> DataFrame:
    return calendar.where("is_session").select(
        col("calendar_date").alias("bar_date"), "is_session"
    )


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it."""
    ticker = col("ticker")
    bar_date = col("bar_date")
    volume = col("volume")
    has_valid_prices = coalesce(
        reduce(and_, (is_positive(col(name)) for name in PRICE_COLUMNS)), lit(False)
    )
    body_low = least("open_price", "close_price")
    body_high = greatest("open_price", "close_price")
    return {
        "no_ticker": ticker.isNull() | (ticker == ""),
        "odd_ticker": ticker.rlike(r"[^A-Z0-9._-]"),
        "no_date": bar_date.isNull(),
        "not_a_session": bar_date.isNotNull() & col("is_session").isNull(),
        "bad_price": ~has_valid_prices,
        "bad_range": has_valid_prices
        & ((body_low < col("low_price")) | (body_high > col("high_price"))),
        "bad_volume": volume.isNull() | (volume < 0),
    }


def with_rule_violations(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array (null if valid) to each distinct record, including superseded versions."""
    violations = concat_ws(
        ",",
        *(
            when(condition, name)
            for name, condition in _build_validation_rules().items()
        )
    )
    joined = records.distinct().join(
        _get_trading_sessions(calendar), "bar_date", "left"
    )
    return joined.select(
        *records.columns, split(nullif(violations, lit("")), ",").alias("broken_rules")
    )


def missing_sessions(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find gaps of consecutive missing trading sessions between each ticker's first and last record.

    A ticker's dates and the session list are both bounded by the calendar size, so they are compared as arrays and
    only the missing sessions are exploded into rows.
    """
    sessions = (
        _get_trading_sessions(calendar)
        .agg(sort_array(collect_set("bar_date")))
        .scalar()
    )
    ticker_dates = (
        drop_null_keys(records, DAILY_KEY)
        .groupBy("ticker")
        .agg(collect_set("bar_date").alias("days"))
    )
    date_ranges = ticker_dates.select(
        "ticker",
        array_min("days").alias("first_day"),
        array_max("days").alias("last_day"),
        sort_array(array_except(sessions, "days")).alias("absent"),
    )
    exploded = date_ranges.select("*", posexplode("absent").alias("rank", "session"))
    missing = exploded.where(col("session").between(col("first_day"), col("last_day")))

    # Gaps and islands: a session's calendar position minus its rank among missing sessions is constant within a run.
    runs = missing.withColumn(
        "run", array_position(sessions, col("session")) - col("rank")
    )
    gaps = runs.groupBy("ticker", "run").agg(
        F.min("session").alias("gap_start"),
        F.max("session").alias("gap_end"),
        count("*").alias("missing_sessions"),
    )
    return gaps.drop("run")


def reconcile_feeds(
    minute_bars: DataFrame, daily_bars: DataFrame, tolerance_pct: float = 0.1
) -> DataFrame:
    """Join daily rollups of the minute feed to fetched daily bars, with a ``status`` for whether the closes match."""
    minute_rollups = roll_up_minutes_to_days(minute_bars).select(
        *DAILY_KEY,
        "minutes",
        col("close_price").alias("minute_close"),
        col("volume").alias("minute_volume")
    )
    fetched_bars = daily_bars.select(
        *DAILY_KEY,
        "record_id",
        col("close_price").alias("daily_close"),
        col("volume").alias("daily_volume")
    )
    close_diff_pct = try_divide(
        100 * (col("minute_close") - col("daily_close")), "daily_close"
    )
    status = (
        when(col("record_id").isNull(), "no_daily_bar")
        .when(close_diff_pct.isNull(), "unknown")
        .when(F.round(F.abs(close_diff_pct), 6) <= tolerance_pct, "match")
        .otherwise("mismatch")
    )
    joined = minute_rollups.join(fetched_bars, list(DAILY_KEY), "left")
    return joined.withColumns({"close_gap_pct": close_diff_pct, "status": status}).drop(
        "record_id"
    )


def reconcile_trades(trade_candles: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Compare minute coverage, and prices and volumes in shared minutes, for each ticker and day in either feed.

    ``closes_outside`` counts polled closes outside that minute's traded price range. ``status`` is ``both``, or
    ``no_polls`` or ``no_trades`` if the corresponding feed is missing the entire day.
    """
    polled = resample_minutes(minute_bars, [1]).select(
        "ticker",
        col("bucket_start").alias("bar_start"),
        "minutes",
        "close_price",
        col("volume").alias("polled"),
    )
    traded = trade_candles.select(
        *MINUTE_KEY, "low_price", "high_price", col("volume").alias("traded")
    )
    in_both_feeds = isnotnull("minutes") & isnotnull("traded")
    joined = polled.join(traded, list(MINUTE_KEY), "full")
    daily_stats = joined.groupBy(
        "ticker", col("bar_start").cast("date").alias("bar_date")
    ).agg(
        count("minutes").alias("polled_minutes"),
        count("traded").alias("traded_minutes"),
        count_if(in_both_feeds).alias("shared_minutes"),
        count_if(
            ~col("close_price").between(col("low_price"), col("high_price"))
        ).alias("closes_outside"),
        F.sum(when(in_both_feeds, col("polled"))).alias("polled_volume"),
        F.sum(when(in_both_feeds, col("traded"))).alias("traded_volume"),
    )
    status = when(col("polled_minutes") == 0, "no_polls").when(
        col("traded_minutes") == 0, "no_trades"
    )
    return daily_stats.withColumn("status", status.otherwise("both"))
