"""Tests that compare sketch estimates with exact results on feeds that exceed sketch capacity."""

import math

import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from candlemill.operators.sketches import (
    estimate_frequent_tickers,
    estimate_distinct_bars,
)
from candlemill.plans import intraday, market
from candlemill.plans.common_sql import RETURNS
from tests.building import MARKET_OPEN, collect_sorted_tuples
from tests.comparing import run_sql


@pytest.fixture(params=["awkward_market", "wide_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        WITH {RETURNS}
        SELECT CAST(date_trunc('month', bar_date) AS DATE), list(daily_return ORDER BY daily_return)
        FROM daily_moves GROUP BY 1"""
    returns_by_month = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    actual = collect_sorted_tuples(market.approx_return_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (month, p)
        for month in sorted(returns_by_month)
        for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for month, percent, count, quantile in actual:
        min_rank = math.floor((percent / 100 - 0.001) * count)
        max_rank = math.ceil((percent / 100 + 0.001) * count) + 1
        assert count == len(returns_by_month[month])
        assert (
            returns_by_month[month][max(min_rank, 1) - 1]
            <= quantile
            <= returns_by_month[month][min(max_rank, count) - 1]
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT label, count(*), count(DISTINCT ticker), count(DISTINCT (ticker, bar_start))
        FROM (SELECT *, unnest([strftime(bar_start, '%Y-%m-%d'), strftime(bar_start, '%Y-%m'), 'all']) AS label
              FROM minute_polls WHERE ticker IS NOT NULL AND bar_start IS NOT NULL)
        GROUP BY label ORDER BY label"""
    expected = [
        (
            label,
            row_count,
            approx(ticker_count, rel=0.05, abs=2),
            approx(bar_count, rel=0.05, abs=2),
        )
        for label, row_count, ticker_count, bar_count in zip(
            *run_sql(sql, data_dir).to_pydict().values()
        )
    ]
    assert (
        collect_sorted_tuples(intraday.approx_distinct_bars(spark, data_dir))
        == expected
    )


def test_approx_busiest_tickers_finds_heavy_hitters_within_tolerance(spark, data_dir):
    sql = """
        SELECT CAST(received_at AS DATE) AS day, ticker, count(*), CAST(sum(count(*)) OVER (PARTITION BY day) AS BIGINT)
        FROM trade_ticks WHERE ticker IS NOT NULL GROUP BY day, ticker"""
    exact_counts = {
        row[:2]: row[2:] for row in zip(*run_sql(sql, data_dir).to_pydict().values())
    }
    actual = collect_sorted_tuples(intraday.approx_busiest_tickers(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    }
    for day, ticker, day_row_count, estimate in actual:
        count, total = exact_counts[day, ticker]
        assert (
            day_row_count == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.0025 * total
        )


def test_sketches_are_accurate_on_high_cardinality_feed(spark):
    bucket = col("id") % 1000
    ticker = (
        when(bucket < 333, "HOT")
        .when(bucket < 343, "")
        .when(bucket < 347, "MILD")
        .otherwise(col("id").cast("string"))
    )
    timestamp = lit(str(MARKET_OPEN)).cast("timestamp_ntz")
    feed_df = spark.range(300_000).select(
        ticker.alias("ticker"),
        timestamp.alias("received_at"),
        timestamp.alias("bar_start"),
    )
    heavy_hitters = collect_sorted_tuples(
        estimate_frequent_tickers(feed_df), "ticker", "rows_estimate"
    )
    assert heavy_hitters == [
        ("", approx(3_000, abs=750)),
        ("HOT", approx(99_900, abs=750)),
    ]
    assert estimate_distinct_bars(feed_df).first().tickers_estimate == approx(
        195_903, rel=0.05
    )
