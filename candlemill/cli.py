"""CLI entry point: ``python -m candlemill <job> ...``, or ``spark-submit`` with this package's ``__main__.py``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import analysis, compaction, publish
from candlemill.jobs.bar_table import bar_table, load_fetches
from candlemill.jobs.export import export_histories
from candlemill.jobs.flow import feed_ticker, index_histories
from candlemill.jobs.index import build_index, refresh_index
from candlemill.jobs.quarantine import quarantine_daily_bars, quarantine_messages
from candlemill.jobs.retention import purge_expired_days
from candlemill.operators.documents import find_index_mismatches
from candlemill.operators.pages import QUOTE_CLASS, extract_page_elements
from candlemill.operators.versions import daily_bars, get_priced_bars
from candlemill.plans.catalogue import all_queries
from candlemill.session import build_session
from candlemill.sources.lake import read_retired_files
from candlemill.sources.search_index import index_table, open_index
from candlemill.sources.spreading import repartition_if_few_splits
from candlemill.sources.tables import TABLE_SCHEMAS
from candlemill.sources.topics import open_topic, read_file_stream
from candlemill.streaming.bar_topic import (
    DistinctMessages,
    LiveIndex,
    QuoteBoard,
    TopicHealth,
)
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.minute_feed import DailyRollup, FeedRuns, start_poll_producer
from candlemill.streaming.trade_feed import BandAlerts, MinuteBars
from candlemill.streaming.triggers import AVAILABLE_NOW, Trigger, every

Options = argparse.Namespace

_STREAMING_VIEWS = {
    "minute-bars": MinuteBars,
    "band-alerts": BandAlerts,
    "daily-rollup": DailyRollup,
    "feed-runs": FeedRuns,
    "quote-board": QuoteBoard,
    "topic-health": TopicHealth,
    "distinct-messages": DistinctMessages,
    "index": LiveIndex,
}

_TOPIC_ARGUMENT = {"type": open_topic, "help": "kafka://host:port/name, or a folder"}
_DATE_ARGUMENT = {"type": date.fromisoformat, "help": "yyyy-MM-dd"}
_ARGUMENTS = {
    "histories": {"help": "JSON array files, or a .parquet bundle of them"},
    "fetches": {"help": "Parquet table of fetched daily bars"},
    "polls": {"help": "folder into which the minute feed's polls arrive as Parquet"},
    "calendar": {"help": "Parquet table of trading days"},
    "archive": {"help": "Parquet table of archived lines"},
    "pages": {"help": "Parquet table of stored web pages"},
    "bars": {"help": "stored table with one bar per ticker and day"},
    "lake": {"help": "Parquet table partitioned by year, month and day"},
    "store": {"help": "folder of compacted days"},
    "root": {"help": "folder for the consumer's lake, compacted store and checkpoints"},
    "index": {"help": "es://host:port/name, or a folder"},
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for the rejected rows"},
    "bar_topic": _TOPIC_ARGUMENT,
    "command_topic": _TOPIC_ARGUMENT,
    "first_day": _DATE_ARGUMENT,
    "last_day": _DATE_ARGUMENT,
    "end_day": {**_DATE_ARGUMENT, "help": "yyyy-MM-dd, excluded"},
    "load_number": {
        "type": int,
        "help": "rises with each load; use it again to repeat a failed load",
    },
    "view": {"choices": _STREAMING_VIEWS},
    "feed": {
        "help": "folder into which the view's feed arrives as Parquet, or the bar topic"
    },
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of market tables"},
    "--ticker": {
        "help": f"only this ticker; without it, {analysis.DEFAULT_TICKER} for analyse and feed, else all"
    },
    "--class-name": {"default": QUOTE_CLASS, "help": "default: %(default)s"},
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running; without this, catch up and stop",
    },
    "--since": {**_DATE_ARGUMENT, "help": "yyyy-MM-dd; check no earlier days"},
    "--fetches": {"help": "fetched daily bars from which band-alerts takes new bands"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}

_JOBS: list[tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = []


def _register_job(*argument_names: str):
    """Register a function as a subcommand of the same name, with the given arguments."""

    def register(func: Callable[[SparkSession, Options], None]):
        _JOBS.append((func, argument_names))
        return func

    return register


def _read(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _show_or_write(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _get_ticker_or_default(options: Options) -> str:
    return analysis.DEFAULT_TICKER if options.ticker is None else options.ticker


def _get_trigger(options: Options) -> Trigger:
    return AVAILABLE_NOW if options.every is None else every(options.every)


@_register_job("histories", "output", "--ticker")
def analyse(spark: SparkSession, options: Options) -> None:
    """Write one ticker's summary report and per-day indicator table, and print the report."""
    outputs = analysis.analyse_ticker(
        spark, options.histories, options.output, _get_ticker_or_default(options)
    )
    analysis.read_report(spark, outputs.report).show(vertical=True)


@_register_job("histories", "output")
def analyse_market(spark: SparkSession, options: Options) -> None:
    """Write the summary report and the per-day indicator table for all tickers."""
    analysis.analyse_histories(
        spark,
        options.histories,
        analysis.AnalysisOutputs.named_after("market", options.output),
    )


@_register_job("fetches", "output", "first_day", "end_day", "--ticker")
def export(spark: SparkSession, options: Options) -> None:
    """Write a range of daily bars as one JSON array file per ticker."""
    records = _read(spark, "daily_bars", options.fetches)
    export_histories(
        records, options.output, options.first_day, options.end_day, options.ticker
    )


@_register_job("histories", "bar_topic", "--ticker")
def publish_histories(spark: SparkSession, options: Options) -> None:
    """Publish every record in the history files to the bar topic."""
    publish.publish_histories(
        spark, options.histories, options.bar_topic, options.ticker
    )


@_register_job("polls", "bar_topic", "output", "--every", "--ticker")
def publish_polls(spark: SparkSession, options: Options) -> None:
    """Stream incoming minute polls to the bar topic, checkpointing to the output folder."""
    polls = read_file_stream(spark, options.polls, TABLE_SCHEMAS["minute_polls"])
    start_poll_producer(
        polls, options.bar_topic, options.output, _get_trigger(options), options.ticker
    ).awaitTermination()


@_register_job(
    "fetches", "polls", "output", "bar_topic", "first_day", "end_day", "--ticker"
)
def feed(spark: SparkSession, options: Options) -> None:
    """Export one ticker's history file, then publish its records and the ticker's minute polls to the bar topic."""
    records = _read(spark, "daily_bars", options.fetches)
    polls = _read(spark, "minute_polls", options.polls)
    date_range = options.first_day, options.end_day
    feed_ticker(
        records,
        polls,
        options.output,
        options.bar_topic,
        *date_range,
        _get_ticker_or_default(options),
    )


@_register_job("command_topic", "first_day", "last_day")
def publish_commands(spark: SparkSession, options: Options) -> None:
    """Publish a merge command for each day in a date range."""
    publish.publish_merge_commands(
        spark, options.command_topic, options.first_day, options.last_day
    )


@_register_job("bar_topic", "command_topic", "root", "--every")
def consume(spark: SparkSession, options: Options) -> None:
    """Ingest the bar topic into the lake and compact the days requested by merge commands."""
    consumer = Consumer.under(options.root, options.bar_topic, options.command_topic)
    if options.every is None:
        consumer.catch_up(spark)
        consumer.report_undated(spark)
        return
    consumer.report_undated(spark)
    with consumer.running(spark, every(options.every)) as streams:
        streams.wait()


@_register_job("lake", "store", "first_day", "last_day")
def compact(spark: SparkSession, options: Options) -> None:
    """Compact the lake partitions in a date range immediately."""
    compaction.compact_range(
        spark, options.lake, options.store, options.first_day, options.last_day
    )


@_register_job("lake", "store", "--since")
def recompact(spark: SparkSession, options: Options) -> None:
    """Compact the days whose compacted file is missing or incomplete."""
    compaction.recompact_stale_days(spark, options.lake, options.store, options.since)


@_register_job("lake", "store", "end_day", "--output")
def retire(spark: SparkSession, options: Options) -> None:
    """Purge fully compacted days before a cutoff date from the lake, and list the files it no longer needs."""
    purge_expired_days(spark, options.lake, options.store, options.end_day)
    _show_or_write(read_retired_files(spark, options.lake), options)


@_register_job("archive", "store")
def restore_archive(spark: SparkSession, options: Options) -> None:
    """Restore archived lines to their day folders."""
    compaction.restore_archive(
        _read(spark, "archive_lines", options.archive), options.store
    )


@_register_job("store", "index")
def index(spark: SparkSession, options: Options) -> None:
    """Upsert a document with indicators per ticker and day, using the daily bar or, if absent, a minute-bar rollup."""
    build_index(spark, options.store, options.index, roll_up_minutes=True)


@_register_job(
    "histories", "bar_topic", "command_topic", "root", "index", "first_day", "last_day"
)
def flow(spark: SparkSession, options: Options) -> None:
    """Publish history files, ingest them into the lake, then compact and index a date range."""
    consumer = Consumer.under(options.root, options.bar_topic, options.command_topic)
    index_histories(
        spark,
        options.histories,
        consumer,
        options.index,
        options.first_day,
        options.last_day,
    )


@_register_job("fetches", "load_number", "bars", "quarantine")
def load(spark: SparkSession, options: Options) -> None:
    """Merge fetched bars into the bar table."""
    records = _read(spark, "daily_bars", options.fetches)
    load_fetches(
        records, options.load_number, bar_table(spark, options.bars), options.quarantine
    )


@_register_job("fetches", "load_number", "bars", "index")
def refresh(spark: SparkSession, options: Options) -> None:
    """Merge fetched bars into the bar table and rewrite the index documents they may affect."""
    records = _read(spark, "daily_bars", options.fetches)
    refresh_index(
        records,
        options.load_number,
        bar_table(spark, options.bars),
        open_index(spark, options.index),
    )


@_register_job("fetches", "calendar", "output")
def check_bars(spark: SparkSession, options: Options) -> None:
    """Validate fetched bars and split them into clean and quarantined rows."""
    records = _read(spark, "daily_bars", options.fetches)
    calendar = _read(spark, "trading_calendar", options.calendar)
    quarantine_daily_bars(records, calendar, options.output)


@_register_job("bar_topic", "output")
def check_messages(spark: SparkSession, options: Options) -> None:
    """Split the bar topic into valid bars and quarantined messages."""
    quarantine_messages(options.bar_topic.read(spark), options.output)


@_register_job("fetches", "index", "--output")
def check_index(spark: SparkSession, options: Options) -> None:
    """List the documents of a stored index that are missing or out of date."""
    bars = daily_bars(_read(spark, "daily_bars", options.fetches))
    _show_or_write(
        find_index_mismatches(index_table(spark, options.index).read(), bars), options
    )


@_register_job("pages", "--class-name", "--output")
def extract(spark: SparkSession, options: Options) -> None:
    """Extract the text of elements with a given CSS class from stored web pages."""
    pages = repartition_if_few_splits(_read(spark, "quote_pages", options.pages))
    _show_or_write(extract_page_elements(pages, options.class_name), options)


@_register_job("view", "feed", "output", "--every", "--fetches")
def follow(spark: SparkSession, options: Options) -> None:
    """Maintain a streaming view of a feed."""
    view = _STREAMING_VIEWS[options.view](spark, options.output)
    if isinstance(view, BandAlerts) and options.fetches:
        view.set_daily_bars(
            get_priced_bars(_read(spark, "daily_bars", options.fetches))
        )
    if view.feed == "bar_messages":
        stream = open_topic(options.feed).read_stream(spark, spread=True)
    else:
        stream = read_file_stream(spark, options.feed, TABLE_SCHEMAS[view.feed])
    view.start(stream, _get_trigger(options)).awaitTermination()


@_register_job("query", "data_dir", "--output")
def query(spark: SparkSession, options: Options) -> None:
    """Run one of the predefined queries."""
    _show_or_write(all_queries()[options.query](spark, options.data_dir), options)


def parse_arguments(argv: Sequence[str] | None = None) -> Options:
    """Parse command-line arguments. Call ``run(spark, options)`` on the result to run the selected job."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Price-bar ingest and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for func, argument_names in _JOBS:
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in argument_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    logging.basicConfig()
    logging.getLogger("candlemill").setLevel(logging.INFO)
    with build_session(f"candlemill {options.job}") as spark:
        options.run(spark, options)
