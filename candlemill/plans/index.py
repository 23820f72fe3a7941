"""Queries that build or refresh the indicator index and return its documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.bar_table import bar_table
from candlemill.jobs.compaction import restore_archive
from candlemill.jobs.flow import index_histories, index_polls
from candlemill.jobs.index import build_index, refresh_index
from candlemill.operators.indicators import INDICATOR_COLUMNS
from candlemill.plans.defaults import CUTOFF_DAY, FIRST_MERGE_DAY, LAST_MERGE_DAY
from candlemill.plans.inputs import split_at_date
from candlemill.sources.search_index import DOCUMENT_ID, index_table
from candlemill.sources.stored_tables import ReadFilter
from candlemill.sources.tables import TABLE_SCHEMAS, read_table, table_path
from candlemill.sources.topics import FileTopic, read_file_stream
from candlemill.streaming.bar_topic import LiveIndex
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.replay import replay
from candlemill.workspace import new_run_folder

_CHART_COLUMNS = (DOCUMENT_ID, "close", *INDICATOR_COLUMNS)


def indicator_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archived day partitions as one document per ticker and day, containing the bar and its indicators."""
    run_dir = new_run_folder(spark, "index")
    restore_archive(
        read_table(spark, data_dir, "archive_lines"), f"{run_dir}/compacted"
    )
    build_index(spark, f"{run_dir}/compacted", f"{run_dir}/index")
    return index_table(spark, f"{run_dir}/index").read()


def history_to_index_flow(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MERGE_DAY,
    last_day: date = LAST_MERGE_DAY,
) -> DataFrame:
    """Publish the history files, ingest them into the lake, then compact and index the requested date range."""
    root = new_run_folder(spark, "flow")
    source_path = table_path(data_dir, "history_files")
    index_histories(
        spark,
        source_path,
        _create_consumer_with_topics(root),
        f"{root}/index",
        first_day,
        last_day,
    )
    return index_table(spark, f"{root}/index").read().select(*_CHART_COLUMNS)


def minute_feed_to_index_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream minute polls through the topic, lake and compaction, then index the aggregated daily bars."""
    root = new_run_folder(spark, "flow")
    polls = read_file_stream(
        spark, table_path(data_dir, "minute_polls"), TABLE_SCHEMAS["minute_polls"]
    )
    index_polls(polls, _create_consumer_with_topics(root), f"{root}/index")
    return index_table(spark, f"{root}/index").read().drop("dividends", "stock_splits")


def index_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Index bars fetched before ``cutoff``, refresh with the remaining bars, and return the upserted documents."""
    run_dir = new_run_folder(spark, "index")
    bars = bar_table(spark, f"{run_dir}/bars")
    index = index_table(spark, f"{run_dir}/index")
    initial_batch, incremental_batch = split_at_date(
        read_table(spark, data_dir, "daily_bars"), "fetched_at", cutoff
    )
    refresh_index(initial_batch, 1, bars, index)
    initial_writes = index.last_writes()
    refresh_index(incremental_batch, 2, bars, index)
    # Two writes are too few to trigger compaction, so the newer directories contain only the upserted documents.
    return index.read(ReadFilter(after=initial_writes)).select(*_CHART_COLUMNS)


def stream_indicator_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the index incrementally from a replay of the bar topic, including late and corrected bars."""
    view = LiveIndex(spark, new_run_folder(spark, "live-index"))
    replay(
        read_table(spark, data_dir, "bar_messages"),
        "sent_at",
        f"{view.folder}/inbox",
        view.start,
    )
    return view.read().select(*_CHART_COLUMNS)


def _create_consumer_with_topics(root: str) -> Consumer:
    return Consumer.under(
        root, FileTopic(f"{root}/bar_topic"), FileTopic(f"{root}/command_topic")
    )
