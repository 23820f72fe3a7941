"""Tests that large, skewed joins and writes split a hot key across multiple tasks."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, make_dt_interval, when

from candlemill.operators.messages import build_minute_messages
from candlemill.operators.pages import check_quotes
from candlemill.operators.tiles import assign_tiles
from candlemill.operators.versions import daily_bars
from candlemill.schemas import CANDLE_COLUMNS, MINUTE_KEY
from candlemill.sources.stored_tables import Layout, StoredTable
from candlemill.streaming.trade_feed import BandAlerts
from tests.building import (
    MARKET_OPEN,
    closes,
    read_data_files,
    publish_and_ingest,
    record,
)

ROWS = 30_000


@pytest.fixture(scope="module")
def cramped(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and low AQE thresholds, so small data triggers skew handling."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def feed(cramped) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share the same ticker, date and poll ID."""
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return cramped.range(ROWS, numPartitions=8).select(
        col("id").alias("record_id"),
        skewed_key.alias("poll_id"),
        skewed_key.cast("string").alias("ticker"),
        (
            lit(str(MARKET_OPEN)).cast("timestamp_ntz") + make_dt_interval(skewed_key)
        ).alias("bar_start"),
        date_add(lit(MARKET_OPEN.date()), skewed_key.cast("int")).alias("bar_date"),
        *(col("id").cast("double").alias(name) for name in CANDLE_COLUMNS),
    )


def assert_complete_and_skew_split(df: DataFrame, capsys) -> None:
    assert len(df.collect()) == ROWS
    df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_check_quotes_uses_skew_join_for_hot_ticker(feed, capsys):
    quotes = feed.selectExpr("ticker", "bar_date AS quote_date", "close_price AS price")
    assert_complete_and_skew_split(check_quotes(quotes, daily_bars(feed)), capsys)


def test_build_minute_messages_uses_skew_join_for_hot_poll(feed, capsys):
    assert_complete_and_skew_split(build_minute_messages(feed), capsys)


def test_assign_tiles_uses_skew_join_for_hot_cell(feed, capsys):
    members = feed.selectExpr(
        "poll_id AS cell",
        "md5(string(record_id)) AS ticker",
        "record_id < 15000 AS is_query",
    )
    assert_complete_and_skew_split(assign_tiles(members, tile_size=ROWS), capsys)


def test_band_alerts_use_skew_join_for_hot_ticker(cramped, feed, tmp_path, capsys):
    alerts = BandAlerts(cramped, str(tmp_path))
    alerts.set_daily_bars(closes(cramped, **{str(i): [1.0, 2.0] for i in range(1000)}))
    trades = feed.select(
        "record_id",
        "ticker",
        lit(MARKET_OPEN.date()).alias("trade_date"),
        lit(9.0).alias("price"),
    )
    assert_complete_and_skew_split(
        alerts.breaches_among(trades, [MARKET_OPEN.date()]), capsys
    )


def test_journal_lookup_uses_skew_join_for_hot_minute(cramped, feed, tmp_path, capsys):
    df = feed.select(
        "record_id",
        "ticker",
        lit(str(MARKET_OPEN)).cast("timestamp_ntz").alias("bar_start"),
    )
    journal = StoredTable(
        cramped, str(tmp_path), df.schema.toDDL(), [], Layout.by_minute("bar_start")
    )
    journal.upsert(df)
    assert_complete_and_skew_split(journal.matching(df, MINUTE_KEY), capsys)


def test_ingest_splits_only_skewed_days_across_tasks(cramped, consumer):
    skewed_day_bars = (record(f"T{i}", "2024-08-05", i) for i in range(5000))
    publish_and_ingest(
        cramped, consumer, *skewed_day_bars, *[record("A", "2024-08-06", 1.0)] * 20
    )
    day_partitions = [path.split("/")[2] for path in read_data_files(consumer.lake)]
    assert day_partitions.count("day=05") > 4 and day_partitions.count("day=06") == 1
