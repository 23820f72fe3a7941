"""Shared helpers for loading and preparing query inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.operators.versions import daily_bars, minute_bars, get_priced_bars
from candlemill.sources.tables import read_table, table_path
from candlemill.sources.topics import FileTopic
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.triggers import AVAILABLE_NOW
from candlemill.workspace import new_run_folder


def read_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bars(read_table(spark, data_dir, "daily_bars"))


def read_priced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_priced_bars(read_table(spark, data_dir, "daily_bars"))


def read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return minute_bars(read_table(spark, data_dir, "minute_polls"))


def open_recorded_topic(data_dir: str, table_name: str) -> FileTopic:
    return FileTopic(table_path(data_dir, table_name))


def create_consumer_and_ingest(spark: SparkSession, data_dir: str) -> Consumer:
    """Create a consumer for the bar and command topics in ``data_dir`` and ingest all available bar messages."""
    bar_topic = open_recorded_topic(data_dir, "bar_messages")
    command_topic = open_recorded_topic(data_dir, "command_messages")
    consumer = Consumer.under(
        new_run_folder(spark, "consumer"), bar_topic, command_topic
    )
    consumer.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
    return consumer


def split_at_date(
    df: DataFrame, timestamp_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows dated before ``cutoff`` and rows dated on or after it."""
    is_before_cutoff = col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
