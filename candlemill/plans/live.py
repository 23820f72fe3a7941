"""Queries that replay a recorded feed through a streaming view, with restarts, and return the view's final state."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.plans.inputs import read_priced_bars
from candlemill.sources.tables import read_table
from candlemill.streaming.bar_topic import DistinctMessages, QuoteBoard, TopicHealth
from candlemill.streaming.minute_feed import DailyRollup, FeedRuns
from candlemill.streaming.replay import replay
from candlemill.streaming.trade_feed import BandAlerts, MinuteBars
from candlemill.streaming.views import LiveView
from candlemill.workspace import new_run_folder

_ARRIVAL_COLUMNS = {
    "trade_ticks": "received_at",
    "minute_polls": "polled_at",
    "bar_messages": "sent_at",
}


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update one-minute candles incrementally from a trade stream, handling late and redelivered trades."""
    return _run_streaming_view(
        MinuteBars(spark, new_run_folder(spark, "minute-bars")), data_dir, "trade_ticks"
    )


def stream_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for trades that breach the Bollinger bands of their ticker's previous daily bar."""
    alerts = BandAlerts(spark, new_run_folder(spark, "band-alerts"))
    alerts.set_daily_bars(read_priced_bars(spark, data_dir))
    return _run_streaming_view(alerts, data_dir, "trade_ticks")


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily candles incrementally from the minute feed, deduplicating re-sent minute bars."""
    return _run_streaming_view(
        DailyRollup(spark, new_run_folder(spark, "daily-rollup")),
        data_dir,
        "minute_polls",
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each ticker's minute polls, including the previous session's end time to identify outages."""
    return _run_streaming_view(
        FeedRuns(spark, new_run_folder(spark, "feed-runs")), data_dir, "minute_polls"
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticker's latest minute bar from the bar topic."""
    return _run_streaming_view(
        QuoteBoard(spark, new_run_folder(spark, "quote-board")),
        data_dir,
        "bar_messages",
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bar topic's messages, payload bytes and undated messages over a one-hour sliding window."""
    return _run_streaming_view(
        TopicHealth(spark, new_run_folder(spark, "topic-health")),
        data_dir,
        "bar_messages",
    )


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bar topic by dropping messages repeated by producer retries."""
    view = DistinctMessages(spark, new_run_folder(spark, "distinct-messages"))
    return _run_streaming_view(view, data_dir, "bar_messages").drop("payload")


def _run_streaming_view(view: LiveView, data_dir: str, feed: str) -> DataFrame:
    replay(
        read_table(view.spark, data_dir, feed),
        _ARRIVAL_COLUMNS[feed],
        f"{view.folder}/inbox",
        view.start,
    )
    return view.read()
