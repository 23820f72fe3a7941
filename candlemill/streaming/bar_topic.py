"""Live views of the bar topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, sha2, struct, window

from candlemill.functions.numbers import truncate_to_long
from candlemill.functions.times import is_valid_time
from candlemill.jobs.bar_table import bar_table
from candlemill.jobs.index import refresh_index
from candlemill.operators.messages import (
    message_version,
    parse_bar_messages,
    payload_bytes,
)
from candlemill.operators.versions import drop_null_keys
from candlemill.schemas import BAR_VALUE_COLUMNS, DAILY_KEY, VERSION_TYPE
from candlemill.sources.search_index import index_table
from candlemill.sources.stored_tables import Layout
from candlemill.streaming.views import LiveView
from candlemill.workspace import cached


class QuoteBoard(LiveView):
    """The latest minute bar and current price per ticker. Resent or late bars for earlier minutes are ignored."""

    feed = "bar_messages"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "ticker string, message_id bigint, bar_date date, time_text string, close_price double, "
            "current_price double"
        )
        self.table = self._table("quotes", schema, ["ticker"], Layout.by_ticker())

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed_df = parse_bar_messages(
            stream, ["ticker", "time_text", "close_price", "current_price"]
        )
        minute_bars_df = drop_null_keys(parsed_df, DAILY_KEY).where(
            is_valid_time(col("time_text"))
        )
        version = message_version(stream).alias("version")
        latest_quote = F.max(
            struct(
                "bar_date",
                "time_text",
                version,
                "message_id",
                "close_price",
                "current_price",
            )
        )
        return (
            minute_bars_df.groupBy("ticker")
            .agg(latest_quote.alias("quote"))
            .select("ticker", "quote.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class TopicHealth(LiveView):
    """Message, byte, ``undated`` and ``backfilled`` counts per sliding window over ``sent_at``."""

    feed = "bar_messages"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self._length, self._slide = length, slide
        schema = "window_start timestamp_ntz, messages bigint, payload_bytes bigint, undated bigint, backfilled bigint"
        self.table = self._table(
            "windows",
            schema,
            ["window_start"],
            Layout.by_minute("window_start", "month"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_window = parse_bar_messages(stream, []).groupBy(
            window("sent_at", self._length, self._slide)
        )
        metrics_df = by_window.agg(
            count("*").alias("messages"),
            F.sum(payload_bytes()).alias("payload_bytes"),
            count_if(isnull("bar_date")).alias("undated"),
            count_if(col("bar_date") < col("sent_at").cast("date")).alias("backfilled"),
        )
        return metrics_df.withColumn("window_start", col("window.start"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class DistinctMessages(LiveView):
    """Messages deduplicated by send time and payload, which a retry preserves no matter how late it arrives."""

    feed = "bar_messages"

    KEY = ["sent_at", "payload_sha256"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "sent_at timestamp_ntz, payload_sha256 string, message_id bigint, payload binary"
        self.table = self._table(
            "messages", schema, self.KEY, Layout.by_minute("sent_at", "week")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hashed_df = stream.where(payload_bytes() > 0).withColumn(
            "payload_sha256", sha2("payload", 256)
        )
        return hashed_df.select(*self.table.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.insert_new(
            batch_df.groupBy(*self.KEY, "payload").agg(
                F.min("message_id").alias("message_id")
            )
        )


class LiveIndex(LiveView):
    """The indicator index of the topic's daily bars. Documents following a late or corrected bar are recomputed."""

    feed = "bar_messages"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = bar_table(spark, f"{folder}/bars", VERSION_TYPE)
        self.table = index_table(spark, f"{folder}/index")

    def prepare(self, stream: DataFrame) -> DataFrame:
        daily_bars_df = drop_null_keys(parse_bar_messages(stream), DAILY_KEY).where(
            isnull("time_text")
        )
        typed_df = daily_bars_df.withColumn("volume", truncate_to_long(col("volume")))
        return typed_df.select(
            *DAILY_KEY, message_version(stream).alias("record_id"), *BAR_VALUE_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            refresh_index(batch_df, batch_id, self.bars, self.table)
