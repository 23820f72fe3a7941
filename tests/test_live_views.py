"""Tests for live views with late, out-of-order and replayed micro-batches."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from candlemill.plans import index_sql, live_sql
from candlemill.plans.inputs import read_priced_bars
from candlemill.sources.tables import TABLE_SCHEMAS, read_table
from candlemill.sources.topics import read_file_stream
from candlemill.streaming.bar_topic import (
    DistinctMessages,
    LiveIndex,
    QuoteBoard,
    TopicHealth,
)
from candlemill.streaming.minute_feed import DailyRollup, FeedRuns
from candlemill.streaming.replay import replay
from candlemill.streaming.trade_feed import BandAlerts, MinuteBars
from candlemill.streaming.triggers import AVAILABLE_NOW, start_foreach_batch
from candlemill.streaming.views import LiveView
from tests.building import moment, table, make_trade_ticks, collect_sorted_tuples
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    MinuteBars: live_sql.STREAM_MINUTE_BARS,
    BandAlerts: live_sql.STREAM_BAND_ALERTS,
    DailyRollup: live_sql.STREAM_DAILY_ROLLUP,
    FeedRuns: live_sql.STREAM_FEED_SESSIONS,
    LiveIndex: index_sql.STREAM_INDICATOR_INDEX,
    QuoteBoard: live_sql.STREAM_LATEST_QUOTES,
    TopicHealth: live_sql.STREAM_FEED_HEALTH,
    # Exclude the message ID because the duplicate that is retained depends on arrival order.
    DistinctMessages: f"SELECT sent_at, payload_sha256 FROM ({live_sql.STREAM_DEDUPE_MESSAGES})",
}


def run_view_on_batch(view: LiveView, batch_df: DataFrame) -> None:
    """Append a batch to the view's input and run the view until all available data is processed."""
    input_dir = f"{view.folder}/inbox"
    batch_df.coalesce(1).write.parquet(input_dir, mode="append")
    view.start(
        read_file_stream(view.spark, input_dir, TABLE_SCHEMAS[view.feed]), AVAILABLE_NOW
    ).awaitTermination()


def simulate_crash_before_commit(view: LiveView, batch_id: int) -> None:
    """Delete the checkpoint's commit marker to simulate a crash right after the batch was written."""
    for marker in Path(view.folder, "checkpoint/commits").glob(f"*{batch_id}*"):
        marker.unlink()


@pytest.fixture(scope="module")
def shuffled_runs(request, spark, awkward_market, tmp_path_factory):
    """Run each selected view on its feed, randomly split into three batches, replaying the second batch."""

    def run_view(view: LiveView) -> LiveView:
        if isinstance(view, BandAlerts):
            view.set_daily_bars(read_priced_bars(spark, awkward_market))
        for batch_id, batch_df in enumerate(
            read_table(spark, awkward_market, view.feed).randomSplit([1.0] * 3, seed=1)
        ):
            run_view_on_batch(view, batch_df)
            if batch_id == 1:
                simulate_crash_before_commit(view, batch_id)
        return view

    view_classes = [
        item.callspec.params["kind"]
        for item in request.session.items
        if "shuffled_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            cls: pool.submit(run_view, cls(spark, str(tmp_path_factory.mktemp("view"))))
            for cls in view_classes
        }


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_view_matches_reference_sql_after_out_of_order_and_replayed_batches(
    shuffled_runs, awkward_market, kind
):
    expected = run_sql(REFERENCE_SQL[kind], awkward_market)
    assert_same_rows(
        shuffled_runs[kind].result().read().select(*expected.column_names), expected
    )


def test_minute_bars_apply_late_trades_and_ignore_duplicates(spark, tmp_path):
    view = MinuteBars(spark, str(tmp_path))
    columns = ("open_price", "close_price", "volume", "trades")
    run_view_on_batch(
        view, make_trade_ticks(spark, (2, 30, 11.0, 5), (3, 400 * 86_400, 20.0, 1))
    )
    assert collect_sorted_tuples(view.read(), *columns) == [
        (11.0, 11.0, 5, 1),
        (20.0, 20.0, 1, 1),
    ]
    run_view_on_batch(view, make_trade_ticks(spark, (2, 30, 11.0, 5), (9, 10, 10.0, 7)))
    assert collect_sorted_tuples(view.read(), *columns) == [
        (10.0, 11.0, 12, 2),
        (20.0, 20.0, 1, 1),
    ]


def test_daily_rollup_applies_downward_revisions_and_ignores_stale_versions(
    spark, tmp_path
):
    view = DailyRollup(spark, str(tmp_path))
    for record_id, high, expected in [
        (5, 99.0, 99.0),
        (7, 12.0, 12.0),
        (6, 50.0, 12.0),
    ]:
        minute_bar = {
            "record_id": record_id,
            "ticker": "A",
            "bar_start": moment(0),
            "high_price": high,
        }
        run_view_on_batch(view, table(spark, "minute_polls", [minute_bar]))
        assert collect_sorted_tuples(view.read(), "high_price", "minutes") == [
            (expected, 1)
        ]


def test_late_poll_merges_adjacent_sessions(spark, tmp_path):
    def make_polls(*seconds: int) -> DataFrame:
        rows = (
            {"record_id": sec, "poll_id": sec, "polled_at": moment(sec), "ticker": "A"}
            for sec in seconds
        )
        return table(spark, "minute_polls", rows)

    view = FeedRuns(spark, str(tmp_path))
    columns = ("run_start", "run_end", "polls", "previous_end")
    run_view_on_batch(view, make_polls(0, 360, 541))
    assert view.read().count() == 3
    run_view_on_batch(view, make_polls(180))
    merged_session = (moment(0), moment(360), 3, None)
    next_session = (moment(541), moment(541), 1, moment(360))
    assert collect_sorted_tuples(view.read(), *columns) == [
        merged_session,
        next_session,
    ]


def test_replay_delivers_rows_exactly_once_in_arrival_order_across_restart(
    spark, tmp_path
):
    feed_df = table(
        spark,
        "trade_ticks",
        ({"trade_id": i, "received_at": moment(i)} for i in reversed(range(120))),
    )
    batches, queries = [], []

    def capture_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append(sorted(batch_df.agg(collect_list("trade_id")).first()[0]))

    def start_query(stream, trigger):
        queries.append(
            start_foreach_batch(
                stream, capture_batch, f"{tmp_path}/checkpoint", trigger
            )
        )
        return queries[-1]

    replay(feed_df, "received_at", f"{tmp_path}/inbox", start_query, deliveries=4)
    assert sum(batches, []) == list(range(120))
    assert len(batches) == 4
    assert [query.isActive for query in queries] == [False, False]
