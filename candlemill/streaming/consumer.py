"""The consumer: one stream ingests the bar topic into the lake, another compacts daily partitions on command."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.compaction import compact_days
from candlemill.operators.messages import parse_bar_messages, parse_commands
from candlemill.sources.filesystem import read_parquet_or_empty
from candlemill.sources.lake import (
    LAKE_PARTITION_COLUMNS,
    to_lake_rows,
    count_undated_messages,
)
from candlemill.sources.topics import Topic
from candlemill.streaming.triggers import AVAILABLE_NOW, Trigger, start_foreach_batch

logger = logging.getLogger(__name__)

INGEST_METRICS = "ingest"

_COMMAND_LOG_SCHEMA = "status string, merge_date date, commands bigint"


class RunningStreams(NamedTuple):
    ingest: StreamingQuery
    compaction: StreamingQuery

    def wait(self) -> None:
        """Block until both queries terminate, raising as soon as either fails."""
        while not all([query.awaitTermination(1) for query in self]):
            pass


@dataclass(frozen=True)
class Consumer:
    """Ingests bars into ``lake`` and compacts them into ``store``. ``state`` holds checkpoints and the command log."""

    bars: Topic
    commands: Topic
    lake: str
    store: str
    state: str

    @classmethod
    def under(cls, root: str, bar_topic: Topic, command_topic: Topic) -> "Consumer":
        """Create a consumer that stores all data and state under ``root``."""
        return cls(
            bar_topic,
            command_topic,
            f"{root}/lake",
            f"{root}/compacted",
            f"{root}/state",
        )

    def start_ingest(self, spark: SparkSession, trigger: Trigger) -> StreamingQuery:
        """Append every bar message to the lake exactly once, including malformed ones.

        Messages without a date go to the default partition and are counted as ``undated`` in each batch's progress.
        Rebalancing writes one file per batch for a low-volume day and splits a high-volume day across many tasks.
        """
        parsed_df = parse_bar_messages(self.bars.read_stream(spark, spread=True))
        lake_df = to_lake_rows(parsed_df).hint("rebalance", *LAKE_PARTITION_COLUMNS)
        metrics = count("*").alias("landed"), count_if(isnull("year")).alias("undated")
        observed_df = lake_df.observe(INGEST_METRICS, *metrics)
        writer = observed_df.writeStream.partitionBy(*LAKE_PARTITION_COLUMNS).option(
            "checkpointLocation", f"{self.state}/ingest"
        )
        return writer.trigger(**trigger).start(
            self.lake, format="parquet", outputMode="append"
        )

    def start_compaction(self, spark: SparkSession, trigger: Trigger) -> StreamingQuery:
        """Compact all days requested in each command batch together. Invalid commands are logged and skipped."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            log_path = f"{self.state}/command_log/batch={batch_id}"
            batch_df.groupBy("status", "merge_date").agg(
                count("*").alias("commands")
            ).write.parquet(log_path, "overwrite")
            command_counts = (
                spark.read.schema(_COMMAND_LOG_SCHEMA).parquet(log_path).collect()
            )
            compact_days(
                spark,
                self.lake,
                self.store,
                (row.merge_date for row in command_counts if row.status == "ok"),
            )
            if skipped_count := sum(
                row.commands for row in command_counts if row.status != "ok"
            ):
                logger.info(
                    "Skipped %d bad commands in batch %d.", skipped_count, batch_id
                )

        commands_df = parse_commands(self.commands.read_stream(spark))
        return start_foreach_batch(
            commands_df, process_batch, f"{self.state}/compaction", trigger
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Ingest all available bars, then process all available commands, and stop."""
        self.start_ingest(spark, AVAILABLE_NOW).awaitTermination()
        self.start_compaction(spark, AVAILABLE_NOW).awaitTermination()

    @contextmanager
    def running(
        self, spark: SparkSession, trigger: Trigger
    ) -> Iterator[RunningStreams]:
        """Run both queries concurrently for the duration of a ``with`` block, raising any query failure on exit."""
        with ExitStack() as stack:
            ingest_query = self.start_ingest(spark, trigger)
            stack.callback(ingest_query.stop)
            compaction_query = self.start_compaction(spark, trigger)
            stack.callback(compaction_query.stop)
            yield RunningStreams(ingest_query, compaction_query)
            for query in (ingest_query, compaction_query):
                if error := query.exception():
                    raise error

    def report_undated(self, spark: SparkSession) -> int:
        """Log and return the total number of messages ingested without a date."""
        undated_count = count_undated_messages(spark, self.lake)
        logger.info("%d messages have landed without a day.", undated_count)
        return undated_count

    def command_log(self, spark: SparkSession) -> DataFrame:
        """Return the number of ``commands`` consumed, grouped by ``status`` and ``merge_date``."""
        log_df = read_parquet_or_empty(
            spark, f"{self.state}/command_log", _COMMAND_LOG_SCHEMA
        )
        return log_df.groupBy("status", "merge_date").agg(
            F.sum("commands").alias("commands")
        )
