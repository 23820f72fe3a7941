"""Operator tests on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pytest import approx

from candlemill.operators import (
    candles,
    market,
    quality,
    signals,
    statistics,
    topic_audits,
)
from candlemill.operators.past_reports import build_point_in_time_reports
from candlemill.operators.symbols import build_symbol_catalogue
from candlemill.operators.trades import compute_arrival_delays
from candlemill.operators.versions import daily_bars, minute_bars
from candlemill.schemas import CANDLE_COLUMNS, TOPIC_RECORD
from tests.building import (
    MARKET_OPEN,
    closes,
    collect_column,
    day,
    fetches,
    messages,
    moment,
    prices_from_returns,
    table,
    make_trade_ticks,
    collect_sorted_tuples,
)

SECONDS_PER_DAY = 86_400


def polled(spark, *bars: tuple):
    """Build minute polls for ticker A from (id, seconds after market open, open, high, low, close, volume) tuples."""
    rows = (
        {
            "record_id": record_id,
            "ticker": "A",
            "bar_start": moment(seconds),
            **dict(zip(CANDLE_COLUMNS, ohlcv)),
        }
        for record_id, seconds, *ohlcv in bars
    )
    return table(spark, "minute_polls", rows)


@pytest.fixture
def revised_bars(spark):
    """Return daily bars for two tickers, where record 2 supersedes record 1 and one bar has an invalid close."""
    rows = [
        (1, "A", 0, 1.0, 99.0, 0.5, 50.0, 900),
        (2, "A", 0, 9.0, 12.0, 8.0, 10.0, 100),
        (3, "A", 4, 11.0, 21.0, 9.0, 20.0, 300),
        (4, "A", 7, 20.0, 15.0, 7.0, math.nan, None),
        (5, "B", 0, 2.0, 4.0, 1.0, 3.0, 50),
    ]
    records = (
        {
            "record_id": record_id,
            "ticker": ticker,
            "bar_date": day(day_offset),
            **dict(zip(CANDLE_COLUMNS, ohlcv)),
        }
        for record_id, ticker, day_offset, *ohlcv in rows
    )
    return daily_bars(table(spark, "daily_bars", records))


def test_statistics_use_latest_versions_and_skip_missing_values(revised_bars):
    assert collect_sorted_tuples(
        statistics.compute_ticker_statistics(revised_bars)
    ) == [
        ("A", 3, 15.0, 21.0, 7.0, 200.0, 400),
        ("B", 1, 3.0, 4.0, 1.0, 50.0, 50),
    ]
    assert collect_sorted_tuples(
        statistics.compute_market_statistics(revised_bars)
    ) == [(2, 4, 11.0, 21.0, 1.0, 150.0, 450)]


def test_period_candles_start_weeks_on_monday_and_use_last_non_null_close(revised_bars):
    assert collect_sorted_tuples(
        candles.build_period_candles(revised_bars.where("ticker = 'A'")).drop("ticker")
    ) == [
        ("month", day(0), 9.0, 21.0, 7.0, 20.0, 400, 3),
        ("week", day(0), 9.0, 21.0, 8.0, 20.0, 400, 2),
        ("week", day(7), 20.0, 15.0, 7.0, None, None, 1),
    ]


def test_current_price_is_last_minute_close_of_each_day(spark):
    trades_df = make_trade_ticks(
        spark,
        (2, 5, 11.0, 1),
        (1, 5, 10.0, 2),
        (3, 70, 12.0, 4),
        (3, 70, 12.0, 4),
        (4, SECONDS_PER_DAY, 20.0, 8),
    )
    candles_df = candles.with_current_price(candles.build_minute_candles(trades_df))
    assert collect_sorted_tuples(
        candles_df,
        "date_text",
        "time_text",
        "open_price",
        "close_price",
        "volume",
        "current_price",
    ) == [
        ("2024-12-16", "09:30", 10.0, 11.0, 3, 12.0),
        ("2024-12-16", "09:31", 12.0, 12.0, 4, 12.0),
        ("2024-12-17", "09:30", 20.0, 20.0, 8, 20.0),
    ]


def test_daily_candles_include_start_date_and_exclude_end_date(spark):
    midnight = -9.5 * 3600
    trades_df = make_trade_ticks(
        spark,
        (1, midnight - 1, 1.0, 1),
        (2, midnight, 5.0, 2),
        (3, 0, 4.0, 3),
        (4, midnight + SECONDS_PER_DAY, 9.0, 1),
    )
    candles_df = candles.build_daily_candles(
        trades_df, date(2024, 12, 16), date(2024, 12, 17)
    )
    assert collect_sorted_tuples(candles_df) == [
        ("A", MARKET_OPEN.date(), 5.0, 5.0, 4.0, 4.0, 5, 2)
    ]


def test_session_candles_handle_early_closes_and_holidays(spark):
    half_day = {
        "calendar_date": MARKET_OPEN.date(),
        "is_session": True,
        "session_minutes": 210,
    }
    calendar_df = table(spark, "trading_calendar", [half_day])
    trades_df = make_trade_ticks(
        spark,
        (1, -1, 1.0, 1),
        (2, 0, 1.0, 2),
        (3, 12_599, 1.0, 4),
        (4, 12_600, 1.0, 8),
        (5, SECONDS_PER_DAY, 1.0, 16),
    )
    session_volumes = collect_sorted_tuples(
        candles.build_session_candles(trades_df, calendar_df), "session_part", "volume"
    )
    assert session_volumes == [
        ("after", 8),
        ("before", 1),
        ("closed", 16),
        ("regular", 6),
    ]


def test_resampling_and_forward_fill_use_latest_poll_per_minute(spark):
    partial_bar = (1, 0, 5.0, 9.0, 5.0, 9.0, 70)
    polls_df = polled(
        spark,
        partial_bar,
        (2, 0, 5.0, 6.0, 4.0, 6.0, 10),
        (3, 180, 7.0, 8.0, 7.0, 8.0, 5),
    )
    assert collect_sorted_tuples(minute_bars(polls_df), "record_id", "high_price") == [
        (2, 6.0),
        (3, 8.0),
    ]
    assert collect_sorted_tuples(
        candles.resample_minutes(minute_bars(polls_df), [5, 60]).drop("ticker")
    ) == [
        (5, moment(0), 5.0, 8.0, 4.0, 8.0, 15, 2),
        (60, moment(-1800), 5.0, 8.0, 4.0, 8.0, 15, 2),
    ]
    assert collect_sorted_tuples(candles.fill_minute_gaps(polls_df).drop("ticker")) == [
        (moment(0), 6.0, 10, False),
        (moment(60), 6.0, 0, True),
        (moment(120), 6.0, 0, True),
        (moment(180), 8.0, 5, False),
    ]


def test_realized_volatility_excludes_overnight_returns(spark):
    prices = {
        0: 100.0,
        300: 100 * math.exp(0.03),
        600: 100 * math.exp(-0.01),
        SECONDS_PER_DAY: 500.0,
    }
    bars_df = polled(
        spark,
        *(
            (seconds, seconds, None, None, None, close)
            for seconds, close in prices.items()
        ),
    )
    assert collect_sorted_tuples(market.compute_realized_volatility(bars_df)) == [
        ("A", MARKET_OPEN.date(), 2, approx(5), approx(4))
    ]


def test_trend_runs_are_detected_and_backtest_holds_only_in_uptrends(spark):
    bars_df = closes(spark, A=[10, 10, 10, 10, 10, 20, 30])
    assert collect_sorted_tuples(signals.find_trend_runs(bars_df).drop("ticker")) == [
        (day(0), day(4), "Sideways", None, 5, 0.0),
        (day(5), day(6), "Uptrend", "Sideways", 2, 50.0),
    ]
    backtest_df = signals.backtest_moving_average_pairs(
        closes(spark, A=[10, 20, 40, 10, 30, 90]), shorts=[1], longs=[2]
    )
    assert collect_sorted_tuples(backtest_df) == [("A", 1, 2, 2, 3, 2 * 0.25 * 3, 9.0)]


def test_consecutive_band_breakouts_increment_streak(spark):
    # One of the twenty closes is 20 above the rest, so the mean is 1 above them and the variance is 20.
    breakouts_df = signals.find_band_breakouts(
        closes(spark, A=[10] * 19 + [30, 30, 10])
    )
    assert collect_sorted_tuples(breakouts_df, "bar_date", "side", "streak") == [
        (day(19), "upper", 1),
        (day(20), "upper", 2),
    ]
    assert collect_column(breakouts_df, "band")[0] == approx(11 + 2 * math.sqrt(20))


def test_rsi_signal_outcome_is_forward_return_after_threshold_crossing(spark):
    # Starting at the second bar, the RSI is 0, 50, 80, 40 and 25.
    outcomes_df = signals.compute_rsi_signal_outcomes(
        closes(spark, A=[17, 16, 17, 20, 15, 9, 9.9]), horizons=[1]
    )
    assert collect_sorted_tuples(
        outcomes_df, "signal_kind", "signals", "median_outcome", "up_share"
    ) == [
        ("overbought", 1, approx(-25), 0.0),
        ("oversold", 1, approx(10), 1.0),
    ]


def test_market_breadth_accumulates_advances_and_declines(spark):
    breadth_df = market.compute_market_breadth(
        closes(spark, A=[1, 2, 3], B=[1, 2, 1], C=[1, 1, 0.5])
    )
    columns = "bar_date", "tickers", "advancers", "decliners", "advance_decline_line"
    assert collect_sorted_tuples(breadth_df, *columns) == [
        (day(0), 3, 0, 0, 0),
        (day(1), 3, 2, 0, 2),
        (day(2), 3, 1, 2, 1),
    ]


def test_betas_use_equal_weighted_market_returns(spark):
    # The market returns are 2%, -2% and 4%.
    bars_df = closes(
        spark, A=prices_from_returns([4, -2, 7]), B=prices_from_returns([0, -2, 1])
    )
    assert collect_sorted_tuples(
        market.compute_market_betas(bars_df, min_returns=3)
    ) == [
        ("A", 3, approx(1.5), approx(1), approx(1)),
        ("B", 3, approx(0.5), approx(-1), approx(1)),
    ]


def test_rolling_risk_annualises_volatility_and_excludes_highs_outside_window(spark):
    risk_df = market.compute_rolling_risk(
        closes(spark, A=[100, 200, 100, 150]), length=2, range_days=1
    )
    assert collect_column(risk_df, "volatility") == [
        None,
        None,
        approx(150 * math.sqrt(126)),
        approx(100 * math.sqrt(126)),
    ]
    assert collect_column(risk_df, "year_high") == [100, 200, 200, 150]
    assert collect_column(risk_df, "at_year_high") == [True, True, False, True]


def test_missing_session_gaps_span_weekends_and_stop_at_last_bar(spark):
    calendar_rows = (
        {"calendar_date": day(day_offset), "is_session": day_offset % 7 < 5}
        for day_offset in range(20)
    )
    records_df = fetches(
        spark, *((day_offset, "A", day_offset, 1.0) for day_offset in (1, 3, 8))
    )
    gaps_df = quality.missing_sessions(
        records_df, table(spark, "trading_calendar", calendar_rows)
    )
    assert collect_sorted_tuples(gaps_df) == [
        ("A", day(2), day(2), 1),
        ("A", day(4), day(7), 2),
    ]


def test_reconciles_minute_bars_with_daily_bars(spark):
    minute_bars_df = polled(
        spark,
        *(
            (day_offset, day_offset * SECONDS_PER_DAY, None, None, None, 100.1)
            for day_offset in range(4)
        ),
    )
    start_offset = (MARKET_OPEN.date() - day(0)).days
    daily_bars_df = fetches(
        spark,
        (1, "A", start_offset, 100.0),
        (2, "A", start_offset + 1, 99.0),
        (3, "A", start_offset + 2, None),
    )
    assert collect_column(
        quality.reconcile_feeds(minute_bars_df, daily_bars_df), "status"
    ) == ["match", "mismatch", "unknown", "no_daily_bar"]


def test_reconciliation_reports_full_day_outage_of_either_feed(spark):
    trade_candles_df = candles.build_minute_candles(
        make_trade_ticks(
            spark, (1, 0, 10.0, 5), (2, 60, 10.0, 1), (3, SECONDS_PER_DAY, 10.0, 1)
        )
    )
    minute_bars_df = polled(
        spark,
        (1, 0, None, None, None, 11.0, 4),
        (2, 2 * SECONDS_PER_DAY, None, None, None, 10.0, 1),
    )
    assert collect_sorted_tuples(
        quality.reconcile_trades(trade_candles_df, minute_bars_df).drop("ticker")
    ) == [
        (date(2024, 12, 16), 1, 2, 1, 1, 4, 5, "both"),
        (date(2024, 12, 17), 0, 1, 0, 0, None, None, "no_polls"),
        (date(2024, 12, 18), 1, 0, 0, 0, None, None, "no_trades"),
    ]


def test_late_arriving_trades_are_grouped_by_trade_date(spark):
    trade = {"ticker": "A", "traded_at": moment(0), "price": 1.0, "shares": 1}
    arrivals = [(1, 0.5), (2, 2 * SECONDS_PER_DAY), (2, 2 * SECONDS_PER_DAY)]
    rows = (
        {**trade, "trade_id": trade_id, "received_at": moment(delay)}
        for trade_id, delay in arrivals
    )
    assert collect_sorted_tuples(
        compute_arrival_delays(table(spark, "trade_ticks", rows))
    ) == [(MARKET_OPEN.date(), 2, 1, 1, 1, 1, 1, 2 * SECONDS_PER_DAY)]


def test_audits_topic_offsets_and_fields(spark):
    messages_df = messages(spark, {"Close": 1}, {"Close": "1"}).union(
        messages(spark, {"close": 1}, first_id=5)
    )
    assert collect_sorted_tuples(
        topic_audits.audit_partitions(messages_df.union(messages(spark, None)))
    ) == [(0, 4, 38, 0, 5, 3, 1)]
    profile = collect_sorted_tuples(
        topic_audits.profile_fields(messages_df, TOPIC_RECORD),
        "field_name",
        "value_type",
        "handling",
    )
    assert profile == [
        ("Close", "number", "read"),
        ("Close", "string", "mistyped"),
        ("close", "number", "ignored"),
    ]


def test_point_in_time_reports_exclude_later_fetches(spark):
    bar_versions = [
        (1, 0, 10.0, 0),
        (2, 1, 20.0, 0),
        (9, 0, 40.0, 1),
        *((5, 0, 0.0, fetch_day) for fetch_day in range(2, 140)),
    ]
    rows = (
        {
            "record_id": record_id,
            "ticker": "A",
            "bar_date": day(bar_day),
            "close_price": close,
            "fetched_at": moment(SECONDS_PER_DAY * fetch_day),
        }
        for record_id, bar_day, close, fetch_day in bar_versions
    )
    reports_df = build_point_in_time_reports(table(spark, "daily_bars", rows))
    assert collect_column(reports_df, "average_close_price", "report_date") == [
        15.0,
        *[30.0] * 139,
    ]
    assert collect_column(reports_df, "rsi", "report_date") == [None, *[0.0] * 139]


def test_symbol_catalogue_groups_variants_by_normalised_ticker(spark):
    rows = [
        (1, "AB", day(0)),
        (1, "AB", day(0)),
        (2, " ab", day(0)),
        (3, "ＡＢ", day(2)),
    ]
    rows += [(4, " ", day(0)), (5, "AB", None)]
    feed_df = spark.createDataFrame(rows, "record long, ticker string, day date")
    assert collect_sorted_tuples(build_symbol_catalogue({"feed": feed_df})) == [
        ("AB", "feed", 3, 3, 2, day(0), day(2), 1)
    ]
