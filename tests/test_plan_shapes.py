"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from candlemill.plans import indicators, intraday, market
from candlemill.sources.lake import read_lake_day
from tests.building import publish_and_ingest, record, collect_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, starting with the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_indicators_share_one_sort_and_partially_deduplicate_before_shuffle(
    spark, sample_market, plan_of
):
    plan = plan_of(indicators.indicators_all(spark, sample_market))
    assert (
        get_plan_operators(plan).count("Exchange"),
        get_plan_operators(plan).count("Sort"),
        get_plan_operators(plan).count("Window"),
    ) == (2, 1, 2)
    assert get_plan_operators(plan).index("HashAggregate") < get_plan_operators(
        plan
    ).index("Exchange")
    assert "SinglePartition" not in plan
    assert (
        "ReadSchema: struct<record_id:bigint,ticker:string,bar_date:date,close_price:double>"
        in plan
    )


def test_date_range_filter_is_pushed_down(spark, sample_market, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(traded_at",
        plan_of(intraday.daily_bars_range(spark, sample_market)),
    )


def test_read_lake_day_prunes_partitions_across_commit_log_compaction(spark, consumer):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSink.log.compactInterval", "2")
    for i in range(3):
        publish_and_ingest(
            session,
            consumer,
            record("A", "2024-08-05", 1.0),
            record("A", "2024-08-06", 1.0),
            first_id=2 * i,
        )
    day_df = read_lake_day(session, consumer.lake, date(2024, 8, 5))
    assert ["/day=05/" in file for file in day_df.inputFiles()] == [True] * 3
    assert collect_sorted_tuples(day_df, "message_id", "day") == [
        (0, "05"),
        (2, "05"),
        (4, "05"),
    ]


@pytest.mark.parametrize("query", [market.top_movers, indicators.latest_indicators])
def test_rank_limit_is_applied_before_shuffle(spark, sample_market, plan_of, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(query(spark, sample_market))
    )


def test_chart_downsample_uses_one_shuffle(spark, sample_market, plan_of):
    assert (
        get_plan_operators(
            plan_of(intraday.chart_downsample(spark, sample_market))
        ).count("Exchange")
        == 1
    )
