"""Tests that point-in-time reports pre-aggregate only the tickers that need it, without affecting results."""

import math
import re

import pytest
from pyspark.sql import DataFrame

from candlemill.operators import past_reports as replay
from candlemill.session import get_shuffle_parallelism
from tests.building import day, moment, table, collect_sorted_tuples


def fetched(
    spark, *fetches: tuple[int | None, str | None, int, float | None, int]
) -> DataFrame:
    """Build daily bars from (record ID, ticker, bar day offset, close, fetch day offset) tuples."""
    columns = "record_id", "ticker", "bar_date", "close_price", "fetched_at"
    rows = (
        (record_id, ticker, day(bar_day), close, moment(86_400 * fetch_day))
        for record_id, ticker, bar_day, close, fetch_day in fetches
    )
    return table(spark, "daily_bars", (dict(zip(columns, row)) for row in rows))


def make_single_fetch_tickers(spark) -> DataFrame:
    """Build enough single-fetch tickers to average at least 20 rows per shuffle task."""
    return fetched(
        spark,
        *(
            (1000 + i, f"T{i}", 0, 1.0, 0)
            for i in range(20 * get_shuffle_parallelism(spark))
        ),
    )


@pytest.fixture
def odd_fetches(spark) -> DataFrame:
    hot = [(200 + i, "HOT", i, 1.0, 0) for i in range(100)]
    refetched = [(100 + i, "REPEATED", 0, float(i), i % 2) for i in range(10)]
    revised = [
        (3, "A", 0, 30.0, 0),
        (1, "A", 0, 10.0, 0),
        (2, "A", 0, 20.0, 1),
        (5, "A", 2, math.inf, 1),
    ]
    duplicates = [(4, "A", 1, 50.0, 0)] * 2
    missing_id = [(None, "B", 0, 9.0, 0), (6, "B", 0, 1.0, 0), (7, "B", 1, 3.0, 0)]
    missing_ticker = [(8, "", 0, None, 0), (9, None, 0, 1.0, 0)]
    return fetched(
        spark, *hot, *refetched, *revised, *duplicates, *missing_id, *missing_ticker
    ).union(make_single_fetch_tickers(spark))


def test_unskewed_tickers_are_shuffled_only_by_ticker(spark, capsys):
    replay.build_point_in_time_reports(make_single_fetch_tickers(spark)).explain()
    assert re.findall(
        r"Exchange hashpartitioning\((.*?)#\d+, \d+\)", capsys.readouterr().out
    ) == ["ticker", "ticker"]


def test_hot_and_refetched_tickers_are_preaggregated(odd_fetches, monkeypatch):
    preaggregated_tickers = set()
    original_latest_versions = replay.latest_versions

    def spy_latest_versions(df, *args):
        preaggregated_tickers.update(row.ticker for row in df.collect())
        return original_latest_versions(df, *args)

    monkeypatch.setattr(replay, "latest_versions", spy_latest_versions)
    replay.build_point_in_time_reports(odd_fetches)
    assert preaggregated_tickers == {"HOT", "REPEATED", "B"}


@pytest.mark.parametrize("most_listed", [0, 10])
def test_both_code_paths_handle_duplicates_revisions_and_nulls_identically(
    odd_fetches, monkeypatch, most_listed
):
    monkeypatch.setattr(replay, "_MOST_LISTED_TICKERS", most_listed)
    reports_df = replay.build_point_in_time_reports(odd_fetches).where(
        "ticker NOT LIKE 'T%'"
    )
    assert collect_sorted_tuples(
        reports_df, "ticker", "bars", "average_close_price"
    ) == [
        ("", 1, None),
        ("A", 2, 40.0),
        ("A", 3, 40.0),
        ("B", 2, 2.0),
        ("HOT", 100, 1.0),
        ("REPEATED", 1, 8.0),
        ("REPEATED", 1, 9.0),
    ]


def test_empty_input_produces_no_reports(spark):
    assert replay.build_point_in_time_reports(fetched(spark)).isEmpty()
