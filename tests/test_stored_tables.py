"""Stored tables lose no data on job failure, and a live view's per-batch cost does not grow with table size."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.dataset as ds
import pytest

from candlemill.sources import stored_tables
from candlemill.sources.filesystem import FileSystem
from candlemill.sources.stored_tables import Layout, ReadFilter, StoredTable
from candlemill.streaming.bar_topic import DistinctMessages, LiveIndex
from candlemill.streaming.minute_feed import DailyRollup, FeedRuns
from candlemill.streaming.trade_feed import BandAlerts, MinuteBars
from tests.building import (
    closes,
    day,
    messages,
    moment,
    record,
    table,
    make_trade_ticks,
    collect_sorted_tuples,
)

BATCHES = 30


def prices(spark, path) -> StoredTable:
    schema = "ticker string, bar_date date, price int"
    return StoredTable(
        spark, str(path), schema, ["ticker", "bar_date"], Layout.by_ticker("bar_date")
    )


def store(stored_table: StoredTable, *rows: tuple[str, int, int]) -> None:
    dated_rows = [
        (ticker, day(day_offset), price) for ticker, day_offset, price in rows
    ]
    stored_table.upsert(
        stored_table.spark.createDataFrame(dated_rows, stored_table.schema).coalesce(1)
    )


def test_upserts_are_compacted_and_last_write_wins(spark, tmp_path):
    stored_table = prices(spark, tmp_path)
    for price in range(12):
        store(stored_table, ("A", 0, price), (f"T{price}", 0, price))
    assert collect_sorted_tuples(stored_table.read(), "ticker", "price") == sorted(
        [("A", 11), *((f"T{n}", n) for n in range(12))]
    )
    assert {path.name for path in (tmp_path / "2024-01-01").iterdir()} == {
        "0-7",
        "8-8",
        "9-9",
        "10-10",
        "11-11",
    }


def test_incremental_read_returns_only_rows_written_after_checkpoint(spark, tmp_path):
    stored_table = prices(spark, tmp_path)
    initial_checkpoint = stored_table.last_writes()
    store(stored_table, ("A", 0, 1), ("B", 0, 1), ("B", 40, 1))
    checkpoint = stored_table.last_writes()
    assert stored_table.read(ReadFilter(after=checkpoint)).isEmpty()

    store(stored_table, ("A", 0, 2), ("C", 80, 2))
    store(stored_table, ("A", 0, 3))
    assert collect_sorted_tuples(
        stored_table.read(ReadFilter(after=checkpoint)), "ticker", "price"
    ) == [("A", 3), ("C", 2)]
    assert collect_sorted_tuples(
        stored_table.read(ReadFilter(after=initial_checkpoint))
    ) == collect_sorted_tuples(stored_table.read())


@pytest.mark.parametrize("series_key", [None, "ticker"])
def test_read_unions_multiple_filters_and_last_write_wins(spark, tmp_path, series_key):
    stored_table = prices(spark, tmp_path)
    store(stored_table, ("A", 0, 1), (None, 0, 1), ("A", 40, 1), ("A", 80, 1))
    store(stored_table, ("A", 0, None), (None, 0, 2))
    filters = (
        ReadFilter(["2024-01-01"]),
        ReadFilter(["2024-02-01"]),
        ReadFilter(["2024-03-01"], []),
    )
    expected = [(None, day(0), 2), ("A", day(0), None), ("A", day(40), 1)]
    assert (
        collect_sorted_tuples(stored_table.read(*filters, series_key=series_key))
        == expected
    )


@pytest.mark.parametrize("renames", range(6))
def test_failure_during_write_or_compaction_loses_no_rows(
    spark, tmp_path, monkeypatch, renames
):
    stored_table = prices(spark, tmp_path)
    original_move = FileSystem.move
    allowed_moves = iter(range(renames))
    monkeypatch.setattr(stored_tables, "WRITES_PER_MERGE", 2)
    store(stored_table, ("A", 0, 1), ("B", 0, 1), ("B", 40, 1))

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise OSError("The application is gone.")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(FileSystem, "move", failing_move)
        store(stored_table, ("A", 0, 2), ("A", 40, 2))
    assert collect_sorted_tuples(
        stored_table.read().where("ticker = 'B'"), "price"
    ) == [(1,), (1,)]
    assert (
        stored_table.read().where(f"ticker = 'A' AND bar_date = '{day(0)}'").count()
        == 1
    )

    store(stored_table, ("A", 0, 2), ("A", 40, 2))
    assert collect_sorted_tuples(stored_table.read(), "ticker", "price") == [
        ("A", 2),
        ("A", 2),
        ("B", 1),
        ("B", 1),
    ]


def trade_batch(spark, number: int):
    """Build a batch with ten trades in a new minute and one late trade from the previous minute."""
    return make_trade_ticks(
        spark, *((100 * number + i, 60 * number + i - 1, 50.0, 1) for i in range(11))
    )


def poll_batch(spark, number: int):
    """Build a poll that repeats the same five minute bars. Every tenth batch starts a new day."""
    open_seconds = 86_400 * (number // 10)
    poll = {
        "poll_id": number,
        "ticker": "A",
        "polled_at": moment(open_seconds + 60 * number),
    }
    rows = (
        {
            **poll,
            "record_id": 5 * number + i,
            "bar_start": moment(open_seconds + 60 * i),
        }
        for i in range(5)
    )
    return table(spark, "minute_polls", rows)


def message_batch(spark, number: int):
    """Build one minute of messages containing the next 30 daily bars for one ticker."""
    bar_dates = (day(30 * number + i) for i in range(30))
    return messages(
        spark,
        *(record("A", str(bar_date), 1.0) for bar_date in bar_dates),
        first_id=60 * number,
    )


FEEDS = {
    MinuteBars: trade_batch,
    BandAlerts: trade_batch,
    DailyRollup: poll_batch,
    FeedRuns: poll_batch,
    DistinctMessages: message_batch,
    LiveIndex: message_batch,
}


def count_stored_rows(directories, slots=None) -> int:
    files = [
        str(file)
        for directory in directories
        for file in Path(directory).glob("*.parquet")
    ]
    return ds.dataset(files).count_rows(
        filter=None if slots is None else ds.field("stored_slot").isin(slots)
    )


@pytest.fixture(scope="module")
def batch_costs(spark, tmp_path_factory) -> dict[type, list[Counter]]:
    """Count the stored rows ``read``, ``written`` and ``merged`` per view and batch. Views run concurrently."""
    session = spark.newSession()
    original_scan = StoredTable._scan
    costs = defaultdict(list)
    session.conf.set("spark.sql.shuffle.partitions", "1")

    def counting_scan(stored_table, directories, slots):
        costs[Path(stored_table.path).parent][-1][
            "merged" if slots is None else "read"
        ] += count_stored_rows(directories, slots)
        return original_scan(stored_table, directories, slots)

    def run_view(view_class: type, view_dir: Path) -> list[Counter]:
        view = view_class(session, str(view_dir))
        view_costs = costs[view_dir]
        if view_class is BandAlerts:
            view.set_daily_bars(closes(session, A=[1.0, 2.0]))
        for batch_id in range(BATCHES):
            view_costs.append(Counter())
            view.apply(
                view.prepare(FEEDS[view_class](session, batch_id).coalesce(1)), batch_id
            )
            uncompacted_writes = (
                path
                for path in view_dir.rglob("[0-9]*-*")
                if len(set(path.name.split("-"))) == 1
            )
            view_costs[-1]["written"] = count_stored_rows(uncompacted_writes) - sum(
                cost["written"] for cost in view_costs
            )
        return view_costs

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(FEEDS)) as pool:
        patch.setattr(StoredTable, "_scan", counting_scan)
        return dict(
            zip(
                FEEDS,
                pool.map(
                    run_view, FEEDS, [tmp_path_factory.mktemp("view") for _ in FEEDS]
                ),
            )
        )


@pytest.mark.parametrize("kind", FEEDS)
def test_rows_read_and_written_per_batch_do_not_grow_with_history(batch_costs, kind):
    costs = batch_costs[kind]
    for metric in ("read", "written"):
        assert max(cost[metric] for cost in costs[-10:]) <= 1.2 * max(
            cost[metric] for cost in costs[:10]
        )
    total = sum(costs, Counter())
    assert total["merged"] < 3 * total["written"]
