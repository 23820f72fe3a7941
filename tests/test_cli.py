"""End-to-end CLI tests, from argument parsing to stored output."""

import pytest

from candlemill.cli import parse_arguments
from candlemill.operators.messages import parse_bar_messages
from candlemill.sources.search_index import index_table
from candlemill.sources.topics import FileTopic
from candlemill.streaming.bar_topic import QuoteBoard
from candlemill.streaming.trade_feed import BandAlerts
from tests.building import (
    read_data_files,
    fetches,
    read_json_lines,
    messages,
    moment,
    record,
    table,
    make_trade_ticks,
    collect_sorted_tuples,
)

MINUTES = [(1, "09:30", 11.0), (2, "09:31", 13.0), (2, "09:30", 12.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Seed ``tmp_path`` with three fetched bars and return a CLI runner that expands ``@`` to that directory."""
    fetches(
        spark, (1, "A", 0, 10.0), (2, "A", 1, 12.0), (3, "A", 2, 14.0)
    ).write.parquet(f"{tmp_path}/fetches")

    def run_command(command: str) -> None:
        options = parse_arguments(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )
        options.run(spark, options)

    return run_command


def test_pipeline_runs_end_to_end_from_fetches_to_index(spark, run, tmp_path):
    run("export @fetches @histories 2024-01-01 2024-02-01")
    run("publish-histories @histories @bars")
    run("publish-commands @commands 2024-01-01 2024-01-01")
    run("consume @bars @commands @consumer")
    run("compact @consumer/lake @consumer/compacted 2024-01-02 2024-01-02")
    assert len(read_data_files(tmp_path / "consumer/compacted")) == 2
    run("recompact @consumer/lake @consumer/compacted --since 2024-01-01")
    run("retire @consumer/lake @consumer/compacted 2024-01-03 --output @retired")
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/retired"), "bars") == [
        (1,),
        (1,),
    ]
    run("index @consumer/compacted @index")
    assert collect_sorted_tuples(
        index_table(spark, f"{tmp_path}/index").read(), "sma_5"
    ) == [(10,), (11,), (12,)]


def test_index_prefers_daily_bar_over_later_minute_bar(spark, run, tmp_path):
    daily_bar = record("A", "2024-01-01", 15.0, Volume=1_000_000)
    minute_bars = [
        record("A", f"2024-01-0{day}", close, Time=time, Volume=7)
        for day, time, close in MINUTES
    ]
    FileTopic(f"{tmp_path}/bars").receive(messages(spark, daily_bar, *minute_bars))
    run("publish-commands @commands 2024-01-01 2024-01-02")
    run("consume @bars @commands @consumer")
    run("index @consumer/compacted @index")
    documents = collect_sorted_tuples(
        index_table(spark, f"{tmp_path}/index").read(), "date", "close", "volume"
    )
    assert documents == [("2024-01-01", 15.0, 1_000_000), ("2024-01-02", 13.0, 14)]


def test_ticker_filter_publishes_one_ticker_and_preserves_other_exports(
    spark, run, tmp_path
):
    fetches(spark, (9, "B", 0, 1.0)).write.parquet(f"{tmp_path}/fetches", mode="append")
    polls = (
        {
            "record_id": ord(ticker),
            "poll_id": 1,
            "ticker": ticker,
            "bar_start": moment(0),
        }
        for ticker in "AB"
    )
    table(spark, "minute_polls", polls).write.parquet(f"{tmp_path}/polls")
    run("export @fetches @histories 2024-01-01 2024-02-01")
    files_before = read_data_files(tmp_path / "histories")

    run("feed @fetches @polls @histories @bars 2024-01-03 2024-02-01 --ticker A")
    run("publish-polls @polls @bars @producer --ticker A")
    published = collect_sorted_tuples(
        parse_bar_messages(FileTopic(f"{tmp_path}/bars").read(spark)),
        "ticker",
        "date_text",
        "time_text",
    )
    assert published == [("A", "2024-01-03", None), *[("A", "2024-12-16", "09:30")] * 2]
    assert (
        read_data_files(tmp_path / "histories")["B_stock_data.json"]
        == files_before["B_stock_data.json"]
    )


def test_export_removes_stale_files_for_tickers_without_bars_in_range(
    spark, run, tmp_path
):
    fetches(spark, (9, "B 100%", 0, 1.0)).write.parquet(
        f"{tmp_path}/fetches", mode="append"
    )
    run("export @fetches @histories 2024-01-01 2024-02-01")
    (tmp_path / "histories/notes.txt").write_text("not a history")
    run("export @fetches @histories 2024-01-02 2024-02-01")
    assert list(read_data_files(tmp_path / "histories")) == [
        "A_stock_data.json",
        "notes.txt",
    ]


def test_check_index_finds_no_mismatches_after_refresh(spark, run, tmp_path):
    run("check-index @fetches @index --output @before")
    run("refresh @fetches 1 @bars @index")
    run("check-index @fetches @index --output @after")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("before", "after")
    ] == [3, 0]


def test_extract_selects_elements_by_class_name(spark, run, tmp_path):
    page = {
        "page_id": 1,
        "html": '<div class="stock-class">A 1.5</div><div class="news">Quiet day</div>',
    }
    table(spark, "quote_pages", [page]).write.parquet(f"{tmp_path}/pages")
    run("extract @pages --class-name news --output @texts")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/texts"), "element_text"
    ) == [("Quiet day",)]


def test_analyse_prints_report(run, tmp_path, capsys):
    run("export @fetches @histories 2024-01-01 2024-02-01")
    run("analyse @histories @out --ticker A")
    assert "average_close_price  | 12.0" in capsys.readouterr().out
    run("analyse-market @histories @out")
    assert read_json_lines(
        tmp_path / "out/market_stock_analysis.json"
    ) == read_json_lines(tmp_path / "out/A_stock_analysis.json")


def test_published_polls_update_latest_quotes(spark, run, tmp_path):
    poll = {
        "record_id": 1,
        "poll_id": 1,
        "ticker": "A",
        "bar_start": moment(0),
        "close_price": 5.0,
    }
    table(spark, "minute_polls", [poll]).write.parquet(f"{tmp_path}/polls")
    run("publish-polls @polls @bars @producer")
    run("follow quote-board @bars @board")
    assert collect_sorted_tuples(
        QuoteBoard(spark, f"{tmp_path}/board").read(), "time_text", "current_price"
    ) == [("09:30", 5.0)]


def test_band_alerts_compute_bands_from_fetched_bars(spark, run, tmp_path):
    make_trade_ticks(spark, (1, 0, 16.0, 1), (2, 1, 16.5, 1)).write.parquet(
        f"{tmp_path}/trades"
    )
    run("follow band-alerts @trades @alerts --fetches @fetches")
    alerts = BandAlerts(spark, f"{tmp_path}/alerts").read()
    assert collect_sorted_tuples(alerts, "side", "band", "first_trade_id") == [
        ("upper", 16.0, 2)
    ]


def test_query_runs_by_name(spark, run, tmp_path, sample_market):
    run(f"query basic_stats_global {sample_market} --output @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


@pytest.mark.parametrize(
    "line", ["", "query no_such_query folder", "compact lake store 2024-01-01 soon"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
