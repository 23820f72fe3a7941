"""Base class for streaming queries that incrementally update a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.sources.stored_tables import Layout, StoredTable
from candlemill.streaming.triggers import Trigger, start_foreach_batch


class LiveView(ABC):
    """A materialized view of a stream. The table, its checkpoint and its helper tables are stored under ``folder``.

    Late rows are always processed, so no view sets a watermark. Spark's state store holds only aggregates that stay
    small; row-level state is kept in stored tables. Each batch reads only the affected minutes or tickers and appends
    only the changed rows.
    """

    # Name of the market table the view consumes.
    feed: ClassVar[str]
    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the table from a prepared micro-batch. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, trigger: Trigger) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        return start_foreach_batch(
            self.prepare(stream_df), self.apply, f"{self.folder}/checkpoint", trigger
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], layout: Layout
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys, layout)
