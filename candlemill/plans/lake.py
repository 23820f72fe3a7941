"""Queries that ingest the bar topic into a data lake and compact its day partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from candlemill.functions.json_records import only
from candlemill.functions.times import date_to_folder, folder_to_date, parse_iso_date
from candlemill.jobs import compaction, retention
from candlemill.operators.records import with_bar_types
from candlemill.plans.defaults import (
    CUTOFF_DAY,
    FIRST_KEPT_DAY,
    FIRST_MERGE_DAY,
    LAST_MERGE_DAY,
    LOOKUP_DAY,
    RESTART_DAY,
)
from candlemill.plans.inputs import (
    create_consumer_and_ingest,
    open_recorded_topic,
    split_at_date,
)
from candlemill.schemas import (
    BAR_VALUE_COLUMNS,
    CANDLE_COLUMNS,
    DAILY_KEY,
    DAILY_RECORD,
)
from candlemill.sources.day_folders import read_day_records
from candlemill.sources.lake import LAKE_PARTITION_COLUMNS, read_lake, read_lake_day
from candlemill.sources.tables import read_table
from candlemill.sources.topics import FileTopic
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.triggers import AVAILABLE_NOW, every
from candlemill.workspace import checkpoint_dataframe, new_run_folder


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bar topic into a lake partitioned by day, and return one row per ingested message."""
    consumer = create_consumer_and_ingest(spark, data_dir)
    consumer.report_undated(spark)
    bars = read_lake(spark, consumer.lake)
    return bars.select(
        "message_id",
        "ticker",
        "date_text",
        "time_text",
        *BAR_VALUE_COLUMNS,
        *LAKE_PARTITION_COLUMNS,
    )


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, stop_day: date = RESTART_DAY
) -> DataFrame:
    """Stop ingestion at ``stop_day`` and restart it twice; return daily counts to verify exactly-once processing."""
    root = new_run_folder(spark, "consumer")
    topic = FileTopic(f"{root}/bar_topic")
    consumer = Consumer.under(
        root, topic, open_recorded_topic(data_dir, "command_messages")
    )
    initial_batch, backlog = split_at_date(
        read_table(spark, data_dir, "bar_messages"), "sent_at", stop_day
    )

    topic.receive(initial_batch)
    consumer.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
    first_run_counts = checkpoint_dataframe(
        compaction.landed_bars(spark, consumer.lake)
    )
    topic.receive(backlog)
    consumer.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
    consumer.start_ingest(spark, AVAILABLE_NOW).awaitTermination()

    by_date = read_lake(spark, consumer.lake).groupBy("bar_date")
    final_counts = by_date.agg(
        count("*").alias("rows_final"),
        count_distinct("message_id").alias("distinct_messages"),
    )
    return _join_daily_counts(
        first_run_counts.withColumnRenamed("landed_bars", "rows_first_run"),
        final_counts,
    )


def scan_day_partition(
    spark: SparkSession, data_dir: str, day: date = LOOKUP_DAY
) -> DataFrame:
    """Read one day's bars from the lake without scanning other partitions."""
    bars = read_lake_day(spark, create_consumer_and_ingest(spark, data_dir).lake, day)
    return bars.select("message_id", "ticker", "time_text", *CANDLE_COLUMNS)


def compact_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MERGE_DAY,
    last_day: date = LAST_MERGE_DAY,
) -> DataFrame:
    """Compact a range of day partitions in one batch job, and return the compacted records."""
    consumer = create_consumer_and_ingest(spark, data_dir)
    compaction.compact_range(spark, consumer.lake, consumer.store, first_day, last_day)
    records = read_day_records(spark, consumer.store, DAILY_RECORD)
    return records.select(
        "folder",
        "ticker",
        parse_iso_date(col("date_text")).alias("bar_date"),
        *BAR_VALUE_COLUMNS,
    )


def stream_compact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the command topic as a stream, and return the compaction status and totals for each requested day."""
    consumer = create_consumer_and_ingest(spark, data_dir)
    consumer.start_compaction(spark, AVAILABLE_NOW).awaitTermination()

    command_counts = _count_valid_commands(spark, consumer).select(
        date_to_folder(col("bar_date")).alias("folder"), "commands"
    )
    records = read_day_records(spark, consumer.store, only(DAILY_RECORD, "close_price"))
    partition_stats = records.groupBy("folder").agg(
        count("*").alias("bars"), F.sum("close_price").alias("close_sum")
    )
    return command_counts.join(partition_stats, "folder", "left").select(
        "folder",
        "commands",
        coalesce("bars", lit(0)).alias("bars"),
        when(isnull("bars"), "missing").otherwise("compacted").alias("status"),
        "close_sum",
    )


def stream_consumer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and compaction concurrently, with commands arriving last; return daily counts for both stores."""
    root = new_run_folder(spark, "consumer")
    command_topic = FileTopic(f"{root}/command_topic")
    consumer = Consumer.under(
        root, open_recorded_topic(data_dir, "bar_messages"), command_topic
    )
    with consumer.running(spark, every(0.1)) as streams:
        streams.ingest.processAllAvailable()
        command_topic.receive(read_table(spark, data_dir, "command_messages"))
        streams.compaction.processAllAvailable()

    counts = _join_daily_counts(
        compaction.landed_bars(spark, consumer.lake),
        _count_valid_commands(spark, consumer),
        compaction.compacted_bars(spark, consumer.store),
    )
    return counts.select(
        "bar_date",
        "landed_bars",
        (col("commands") > 0).alias("commanded"),
        "compacted_bars",
    )


def lake_retention_job(
    spark: SparkSession,
    data_dir: str,
    run_day: date = CUTOFF_DAY,
    first_kept_day: date = FIRST_KEPT_DAY,
) -> DataFrame:
    """Purge expired lake partitions on ``run_day``, then ingest and compact the remaining messages.

    Return daily counts of purged bars, bars still in the lake and compacted bars.
    """
    root = new_run_folder(spark, "consumer")
    topic = FileTopic(f"{root}/bar_topic")
    consumer = Consumer.under(
        root, topic, open_recorded_topic(data_dir, "command_messages")
    )

    def ingest_and_compact(messages: DataFrame) -> None:
        topic.receive(messages)
        consumer.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
        compaction.recompact_stale_days(spark, consumer.lake, consumer.store)

    pre_purge_batch, post_purge_batch = split_at_date(
        read_table(spark, data_dir, "bar_messages"), "sent_at", run_day
    )
    ingest_and_compact(pre_purge_batch)
    retention.purge_expired_days(spark, consumer.lake, consumer.store, first_kept_day)
    ingest_and_compact(post_purge_batch)

    lake_counts = compaction.landed_bars(spark, consumer.lake).withColumnRenamed(
        "landed_bars", "lake_bars"
    )
    counts = _join_daily_counts(
        compaction.retired_bars(spark, consumer.lake), lake_counts
    )
    records = read_day_records(spark, consumer.store, only(DAILY_RECORD, "close_price"))
    partition_stats = records.groupBy("folder").agg(
        count("*").alias("bars"), F.sum("close_price").alias("close_sum")
    )
    daily_stats = counts.join(
        partition_stats.withColumn("bar_date", folder_to_date(col("folder"))),
        "bar_date",
        "left",
    )
    return daily_stats.select(
        *counts.columns, coalesce("bars", lit(0)).alias("compacted_bars"), "close_sum"
    )


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived day partitions as one typed bar table; malformed lines have ``readable`` set to false."""
    store_dir = new_run_folder(spark, "archive")
    compaction.restore_archive(read_table(spark, data_dir, "archive_lines"), store_dir)
    records = with_bar_types(read_day_records(spark, store_dir, DAILY_RECORD))
    return records.select("folder", "readable", *DAILY_KEY, *BAR_VALUE_COLUMNS)


def _count_valid_commands(spark: SparkSession, consumer: Consumer) -> DataFrame:
    valid_commands = consumer.command_log(spark).where(col("status") == "ok")
    return valid_commands.select(col("merge_date").alias("bar_date"), "commands")


def _join_daily_counts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine counts into one row per ``bar_date``. Null dates form their own group; missing counts default to 0."""
    unioned = first
    for df in others:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in unioned.columns
        if name != "bar_date"
    )
    return unioned.groupBy("bar_date").agg(*sum_exprs)
