"""Tests for indicators, signals and statistics against hand-calculated values."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, when
from pytest import approx

from candlemill.operators import adjustments, indicators, market, recurrences, signals
from candlemill.operators.histories import iter_panels
from candlemill.operators.statistics import (
    describe_distribution,
    compute_ticker_summaries,
)
from candlemill.operators.versions import daily_bars
from candlemill.plans.inputs import read_daily_bars
from tests.building import (
    make_arrow_table,
    closes,
    collect_column,
    day,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


def test_deduplication_keeps_entire_row_with_highest_record_id(spark):
    key = {"ticker": "A", "bar_date": day(0)}
    latest_record = {
        **key,
        "record_id": 2,
        "open_price": None,
        "close_price": math.nan,
        "volume": 7,
    }
    rows = [
        latest_record,
        latest_record,
        {**key, "record_id": 1, "open_price": 1.0, "close_price": 1.0},
        {"record_id": 3},
    ]
    bars = daily_bars(table(spark, "daily_bars", rows))
    assert collect_sorted_tuples(bars, "open_price", "close_price", "volume") == [
        (None, None, 7)
    ]


def test_returns_are_null_after_a_zero_or_missing_close(spark):
    bars = indicators.with_returns(closes(spark, A=[0, 1, 2, None, 3, -3]))
    assert collect_column(bars, "daily_return") == [None, None, 100, None, None, -200]


def test_bollinger_bands_are_null_for_single_close_and_zero_width_for_constant_closes(
    spark,
):
    bars = indicators.with_bollinger_bands(closes(spark, A=[5.1, None, 5.1, 5.1]))
    assert collect_column(bars, "bb_std") == [None, None, 0, 0]
    assert collect_column(bars, "bb_upper") == [
        None,
        None,
        *collect_column(bars, "bb_middle")[2:],
    ]


def test_bollinger_band_length_and_width_are_configurable(spark):
    bars = indicators.with_bollinger_bands(
        closes(spark, A=[9, 1, 2, 3]), length=3, width=1.5
    )
    assert collect_sorted_tuples(
        bars.where(col("bar_date") == day(3)), *indicators.BAND_COLUMNS
    ) == [(2, 1, 3.5, 0.5)]
    with pytest.raises(ValueError):
        indicators.with_bollinger_bands(bars, length=0)


def test_rsi_is_null_without_a_loss_and_zero_without_a_gain(spark):
    bars = indicators.with_rsi(
        closes(spark, UP=[10, 11, 12], DOWN=[3, 2, 1], BOTH=[10, 13, 12])
    )
    assert collect_column(bars.where("ticker = 'UP'"), "avg_gain") == approx(
        [0, 1 / 2, 2 / 3]
    )
    assert collect_sorted_tuples(
        bars.where(col("bar_date") == day(2)), "ticker", "rsi"
    ) == [("BOTH", 75), ("DOWN", 0), ("UP", None)]


def test_null_price_change_yields_zero_gain_and_loss(spark):
    bars = indicators.with_rsi(closes(spark, A=[1, None, 3, 3]))
    assert [str(row) for row in collect_sorted_tuples(bars, "gain", "loss")] == [
        "(0.0, 0.0)"
    ] * 4


def test_trend_ignores_floating_point_noise(spark):
    bars = indicators.with_trend(
        closes(spark, FLAT=[0.1] * 30, UP=range(1, 7), DOWN=range(6, 0, -1))
    )
    assert set(collect_column(bars.where("ticker = 'FLAT'"), "trend")) == {"Sideways"}
    assert collect_column(bars.where("ticker = 'UP'"), "trend") == ["Sideways"] * 5 + [
        "Uptrend"
    ]
    assert collect_column(bars.where("ticker = 'DOWN'"), "trend")[-1] == "Downtrend"


def test_momentum_lookback_includes_bars_with_null_close(spark):
    bars = indicators.with_momentum(closes(spark, A=[4, None, 1, 1, 1, 4, 9, 3]))
    assert collect_column(bars, "momentum") == [None] * 5 + [0, None, 2]


def test_ticker_summary_preserves_zero_values(spark):
    summary = compute_ticker_summaries(
        indicators.with_indicators(closes(spark, A=[9, 2, 2, 2, 2, 2, 2]))
    ).first()
    assert (
        summary.rsi,
        summary.momentum,
        summary.average_close_price,
        summary.total_trade_volume,
    ) == (0, 0, 3, None)


def test_indicators_are_independent_of_other_tickers_and_row_order(spark):
    history = [10, 12, 9, 9, 14, None, 13, 15]
    multi_ticker_bars = closes(spark, A=history, B=history[::-1]).orderBy(rand(1))
    expected = indicators.with_indicators(closes(spark, A=history))
    assert_same_rows(
        indicators.with_indicators(multi_ticker_bars).where("ticker = 'A'"),
        expected,
        tolerance=0,
    )


def test_indicators_stay_within_bounds(spark, awkward_market):
    bars = indicators.with_indicators(read_daily_bars(spark, awkward_market))
    assert bars.where("rsi < 0 or rsi > 100 or gain * loss != 0").isEmpty()
    assert bars.where("bb_lower > bb_middle or bb_middle > bb_upper").isEmpty()


def test_adjusted_prices_and_price_index_are_continuous_across_stock_split(spark):
    is_second_day = col("bar_date") == day(1)
    corporate_actions = {
        "stock_splits": when(is_second_day, 2.0),
        "dividends": when(is_second_day, 5.0),
    }
    bars = closes(spark, A=[100, 50, 55]).withColumns(corporate_actions)
    assert collect_column(adjustments.adjust_for_splits(bars), "adj_close") == [
        50,
        50,
        55,
    ]
    assert collect_column(
        adjustments.compute_return_indexes(bars), "price_index"
    ) == approx([100, 100, 110])
    assert collect_column(
        adjustments.compute_return_indexes(bars), "total_index"
    ) == approx([100, 110, 121])


def test_drawdowns_start_at_the_first_of_equal_peaks(spark):
    bars = closes(spark, A=[10, 9, 10, 5, 7, 10, 20, 10], NEVER=[1, 1, 2], OPEN=[4, 3])
    assert collect_sorted_tuples(market.compute_max_drawdowns(bars)) == [
        ("A", 50, day(0), day(3), day(5)),
        ("NEVER", 0, None, None, None),
        ("OPEN", 25, day(0), day(1), None),
    ]


def test_top_movers_break_ties_by_ticker(spark):
    bars = closes(spark, b=[10, 11], B=[30, 33], C=[10, 15], D=[10, 9], FLAT=[5, 5])
    movers = collect_sorted_tuples(
        market.rank_top_movers(bars, places=2), "side", "place", "ticker"
    )
    assert movers == [("gainer", 1, "C"), ("gainer", 2, "B"), ("loser", 1, "D")]


def test_volume_spike_threshold_is_exclusive(spark):
    bars = closes(spark, A=[1, 3, 6, 14]).withColumn(
        "volume", col("close_price").cast("bigint")
    )
    assert collect_sorted_tuples(
        signals.find_volume_spikes(bars, length=2), "volume", "usual_volume"
    ) == [(14, 4.5)]


def test_swing_confirmation_threshold_is_inclusive(spark):
    swings = recurrences.find_price_swings(
        closes(spark, A=[90, 100, 100, 95, 80, 83, 84, 90], B=[7])
    )
    assert collect_sorted_tuples(swings, "bar_date", "kind", "confirmed_on") == [
        (day(1), "peak", day(3)),
        (day(4), "trough", day(6)),
    ]


def test_macd_starts_at_zero(spark):
    macd_df = recurrences.macd(closes(spark, A=[10, 14, 8]), fast=1, slow=3, signal=3)
    assert collect_column(macd_df, "ema_3") == [10, 12, 10]
    assert collect_column(macd_df, "macd_signal") == [0, 1, -0.5]


def test_wilder_smoothing_is_seeded_with_simple_average(spark):
    smoothed = recurrences.compute_wilder_rsi_and_atr(
        closes(spark, A=[10, 13, 12, 12], FLAT=[1, 1, 1], SHORT=[1, 2]), length=2
    )
    assert collect_sorted_tuples(smoothed) == [
        ("A", day(2), 75, 2),
        ("A", day(3), 75, 1),
        ("FLAT", day(2), None, 0),
    ]


def test_panels_have_bounded_size_and_never_split_a_ticker_history():
    lengths = [1] * 40 + [25, 3, 3, 60, 1]
    rows = [
        {"ticker": f"T{i:02}", "close_price": t}
        for i, length in enumerate(lengths)
        for t in range(length)
    ]
    panels = list(
        iter_panels(
            make_arrow_table("daily_bars", rows).to_batches(max_chunksize=7), size=30
        )
    )
    assert [length for panel in panels for length in panel.lengths] == lengths
    assert max(panel["close_price"].size for panel in panels) <= 60
    assert sum(np.nansum(panel["close_price"]) for panel in panels) == sum(
        row["close_price"] for row in rows
    )


@pytest.mark.parametrize("rows_per_slice", [None, 3])
def test_medians_are_exact(spark, rows_per_slice):
    rng = np.random.default_rng(0)
    groups = {"one": [4], "two": [1, 2], "tied": [1, 1, 5, 5]}
    groups |= {"odd": rng.integers(-9, 9, 41), "even": rng.normal(size=50)}
    stats_df = describe_distribution(
        closes(spark, **groups, none=[None]), ["ticker"], "close_price", rows_per_slice
    )
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert dict(collect_sorted_tuples(stats_df, "ticker", "median")) == approx(expected)
