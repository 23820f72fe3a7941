"""Streaming jobs for the minute feed, where each poll is a full snapshot of the trading session so far."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import MICROS_PER_SECOND, epoch_micros
from candlemill.jobs.publish import publish_polls
from candlemill.operators.candles import roll_up_minutes_to_days
from candlemill.operators.lookups import look_up
from candlemill.operators.versions import drop_null_keys, minute_bars, filter_by_ticker
from candlemill.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, DAILY_KEY, MINUTE_KEY
from candlemill.sources.stored_tables import Layout
from candlemill.sources.topics import Topic
from candlemill.streaming.triggers import Trigger, start_foreach_batch
from candlemill.streaming.views import LiveView
from candlemill.workspace import cached


def start_poll_producer(
    polls_df: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger,
    ticker: str | None = None,
) -> StreamingQuery:
    """Publish incoming polls to the bar topic at least once. Each poll must be fully contained in a single file."""
    return start_foreach_batch(
        filter_by_ticker(polls_df, ticker),
        lambda batch_df, _: publish_polls(batch_df, topic),
        checkpoint,
        trigger,
    )


class DailyRollup(LiveView):
    """One candle per ticker and day, aggregated from the latest version of each minute bar.

    A revised minute bar can lower the high or volume, so each affected day is recomputed from its stored minute bars.
    Only bars for the batch's tickers are read, which is at most one poll's worth of data per ticker.
    """

    feed = "minute_polls"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        minute_schema = (
            f"ticker string, bar_start timestamp_ntz, record_id bigint, {CANDLE_SCHEMA}"
        )
        self.minutes = self._table(
            "minutes", minute_schema, MINUTE_KEY, Layout.by_ticker("bar_start", "day")
        )
        schema = f"ticker string, bar_date date, {CANDLE_SCHEMA}, minutes bigint"
        self.table = self._table(
            "days", schema, DAILY_KEY, Layout.by_ticker("bar_date")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_keys(stream, MINUTE_KEY).select(
            *MINUTE_KEY, "record_id", *CANDLE_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        read_filter = self.minutes.places_of(batch_df)
        bar_date = col("bar_start").cast("date").alias("bar_date")
        affected_keys_df = batch_df.select("ticker", bar_date).distinct()
        existing_df = look_up(
            self.minutes.read(read_filter).select("*", bar_date),
            affected_keys_df,
            DAILY_KEY,
            "left_semi",
        ).drop("bar_date")
        versions_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            batch_df.withColumn("is_new", lit(True))
        )
        with cached(minute_bars(versions_df)) as latest_df:
            self.table.upsert(roll_up_minutes_to_days(latest_df))
            self.minutes.upsert(latest_df.where("is_new"))


class FeedRuns(LiveView):
    """Polling sessions per ticker. A gap longer than ``gap_seconds`` is an outage and starts a new session.

    A late poll can merge sessions of any age, so the table stores one row per poll and is sessionized on read. Time is
    bucketed into slots the length of the gap. All polls in a slot belong to the same session, so polls are aggregated
    by slot before any window function runs, then mapped to their session with an equi-join on the slot.
    """

    feed = "minute_polls"

    POLL = ["ticker", "polled_at", "poll_id"]

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 180
    ) -> None:
        super().__init__(spark, folder)
        self._gap_micros = gap_seconds * MICROS_PER_SECOND
        poll_schema = "ticker string, polled_at timestamp_ntz, poll_id bigint"
        layout = Layout.by_minute("polled_at", "week")
        self.journal = self._table(
            "records", f"{poll_schema}, record_id bigint", [], layout
        )
        self.table = self._table(
            "polls", f"{poll_schema}, records bigint", self.POLL, layout
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_keys(stream, ["ticker"]).select(*self.journal.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = self.journal.matching(batch_df, self.POLL).unionByName(batch_df)
        self.table.upsert(
            records_df.groupBy(*self.POLL).agg(
                count_distinct("record_id").alias("records")
            )
        )
        self.journal.upsert(batch_df)

    def read(self) -> DataFrame:
        poll_micros = epoch_micros(col("polled_at"))
        polls_df = self.table.read().withColumn(
            "slot", poll_micros - pmod(poll_micros, lit(self._gap_micros))
        )
        slots_df = polls_df.groupBy("ticker", "slot").agg(
            F.min(poll_micros).alias("first"), F.max(poll_micros).alias("last")
        )
        slot_window = Window.partitionBy("ticker").orderBy("slot")
        is_after_outage = (
            col("first") - lag("last").over(slot_window) > self._gap_micros
        )
        session_ids_df = slots_df.withColumn("after_outage", is_after_outage).select(
            "ticker", "slot", count_if("after_outage").over(slot_window).alias("run")
        )
        sessions_df = (
            look_up(polls_df, session_ids_df, ["ticker", "slot"])
            .groupBy("ticker", "run")
            .agg(
                F.min("polled_at").alias("run_start"),
                F.max("polled_at").alias("run_end"),
                count_distinct("poll_id").alias("polls"),
                F.sum("records").alias("records"),
            )
        )
        previous_end = lag("run_end").over(Window.partitionBy("ticker").orderBy("run"))
        return sessions_df.withColumn("previous_end", previous_end).drop("run")
